-- SKUs with clean sales that are not in the panel.
-- uses: clean_sales, panel
SELECT sku FROM clean_sales EXCEPT SELECT sku FROM panel
