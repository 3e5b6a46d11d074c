-- uses: checked_sales, checked_master, checked_calendar, checked_snapshots
SELECT * FROM (
    SELECT 'sales_daily' AS source_table, sku, date_text, reason FROM checked_sales
    UNION ALL SELECT 'sku_master', sku, date_text, reason FROM checked_master
    UNION ALL SELECT 'retail_calendar', NULL, date_text, reason FROM checked_calendar
    UNION ALL SELECT 'inventory_snapshots', sku, date_text, reason FROM checked_snapshots)
WHERE reason IS NOT NULL
