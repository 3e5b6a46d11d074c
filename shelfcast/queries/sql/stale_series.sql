-- uses: clean_sales, sales_end
SELECT sku, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS observed_days,
       ((FROM sales_end) - max(sale_date))::INT AS days_behind
FROM clean_sales GROUP BY sku HAVING max(sale_date) < (FROM sales_end)
