-- uses: issued_forecasts, clean_sales
SELECT origin, sku, week, origin + 7 * (week - 1) AS week_start, origin + 7 * week - 1 AS week_end,
       count(*)::INT AS days, sum(planned_units) AS forecast, sum(units_sold) AS actual,
       count(units_sold)::INT AS actual_days
FROM (SELECT *, floor((forecast_date - origin) / 7)::INT + 1 AS week, forecast_date AS sale_date FROM issued_forecasts)
LEFT JOIN clean_sales USING (sku, sale_date) GROUP BY origin, sku, week
