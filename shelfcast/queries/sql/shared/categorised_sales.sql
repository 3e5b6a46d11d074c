-- Clean sales with the category of their SKU.
-- uses: clean_sales, clean_master
SELECT clean_sales.*, coalesce(category, 'Category unavailable') AS category
FROM clean_sales LEFT JOIN clean_master USING (sku)
