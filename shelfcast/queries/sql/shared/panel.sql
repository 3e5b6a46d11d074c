-- The clean sales of SKUs that have a row for every day from their first to the last sales day.
-- uses: clean_sales, sales_end
SELECT * FROM clean_sales
QUALIFY count(*) OVER (PARTITION BY sku) = (FROM sales_end) - min(sale_date) OVER (PARTITION BY sku) + 1
