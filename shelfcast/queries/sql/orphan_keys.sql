-- uses: clean_sales, clean_master, clean_calendar
SELECT 'sku_master' AS missing_from, sku AS key_value, count(*) AS sales_rows, sum(units_sold) AS units
FROM clean_sales ANTI JOIN clean_master USING (sku) GROUP BY sku
UNION ALL
SELECT 'retail_calendar', sale_date::VARCHAR, count(*), sum(units_sold)
FROM clean_sales ANTI JOIN clean_calendar ON cal_date = sale_date GROUP BY sale_date
