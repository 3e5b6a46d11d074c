-- uses: all_versions, invalid_rows
WITH raw AS (
    SELECT 'sales_daily' AS source_table, [sku, currency] AS codes, [sale_date] AS labels FROM sales_daily
    UNION ALL SELECT 'sku_master', [sku], [product_name, category, subcategory, launch_date] FROM sku_master
    UNION ALL SELECT 'retail_calendar', [], [cal_date, holiday_name, promotion_event] FROM retail_calendar
    UNION ALL SELECT 'inventory_snapshots', [sku], [snapshot_date] FROM inventory_snapshots),
changed AS (
    SELECT source_table FROM (SELECT source_table, unnest(codes) AS cell FROM raw)
    WHERE cell != coalesce($code(cell), '')
    UNION ALL
    SELECT source_table FROM (SELECT source_table, unnest(labels) AS cell FROM raw)
    WHERE cell != coalesce($label(cell), ''))
SELECT name AS source_table,
       (SELECT count(*) FROM raw WHERE source_table = name) AS input_rows,
       (SELECT count(*) FROM invalid_rows WHERE source_table = name) AS rejected_rows,
       (SELECT coalesce(sum(copies - 1), 0) FROM all_versions WHERE source_table = name)::BIGINT
           AS exact_duplicates_removed,
       (SELECT count(*) FROM all_versions WHERE source_table = name AND versions > 1) AS conflicting_rows,
       (SELECT count(*) FROM all_versions WHERE source_table = name AND versions = 1) AS output_rows,
       (SELECT count(*) FROM changed WHERE source_table = name) AS labels_normalized
FROM (VALUES ('sales_daily'), ('sku_master'), ('retail_calendar'), ('inventory_snapshots')) AS extracts (name)
