-- Clean readings up to the last sales day, of SKUs in both the master and the panel.
-- uses: clean_inventory, clean_master, panel, sales_end
SELECT * FROM clean_inventory
WHERE snapshot_date <= (FROM sales_end) AND sku IN (SELECT sku FROM clean_master) AND sku IN (SELECT sku FROM panel)
