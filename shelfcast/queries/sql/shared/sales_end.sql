-- The last day with clean sales.
-- uses: clean_sales
SELECT max(sale_date) AS end_date FROM clean_sales
