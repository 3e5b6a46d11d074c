-- uses: clean_sales, clean_master
SELECT sku, row_number() OVER (ORDER BY sku) - 1 AS sku_code,
       sku IN (SELECT sku FROM clean_sales) AS has_sales, sku IN (SELECT sku FROM clean_master) AS in_master
FROM (SELECT sku FROM clean_sales UNION SELECT sku FROM clean_master)
