-- uses: clean_sales, clean_master
SELECT sku, launch_date, min(sale_date) AS first_sale_date, count(*) AS early_rows, sum(units_sold) AS early_units
FROM clean_sales JOIN clean_master USING (sku) WHERE sale_date < launch_date GROUP BY ALL
