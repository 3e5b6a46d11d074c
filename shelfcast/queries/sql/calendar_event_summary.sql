-- uses: clean_sales, clean_calendar
SELECT summary, label, avg(units_sold) AS mean_units, count(*) AS sku_days, count(DISTINCT sale_date) AS calendar_days
FROM (SELECT *, unnest(['holiday', 'event']) AS summary, unnest([is_holiday::VARCHAR, promotion_event]) AS label
      FROM clean_sales JOIN clean_calendar ON cal_date = sale_date)
WHERE label IS NOT NULL GROUP BY ALL
