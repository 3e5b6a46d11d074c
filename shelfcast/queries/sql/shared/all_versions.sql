-- One row per distinct valid row of any extract.
-- uses: sales_versions, master_versions, calendar_versions, snapshot_versions
SELECT 'sales_daily' AS source_table, sku, sale_date AS key_date, copies, versions FROM sales_versions
UNION ALL SELECT 'sku_master', sku, NULL, copies, versions FROM master_versions
UNION ALL SELECT 'retail_calendar', NULL, cal_date, copies, versions FROM calendar_versions
UNION ALL SELECT 'inventory_snapshots', sku, snapshot_date, copies, versions FROM snapshot_versions
