-- uses: ingest_analysis_ready, clean_inventory, sales_end, unmatched_inventory, held_skus
-- uses: inventory_value_mismatch, negative_margin, revenue_mismatch
SELECT count(*) AS join_rows,
       count(*) - count(snapshot_date) AS snapshot_unmatched_rows,
       (SELECT max(snapshot_date) FROM clean_inventory) AS latest_inventory_snapshot,
       ((FROM sales_end) - (SELECT max(snapshot_date) FROM clean_inventory))::INT AS snapshot_age_days,
       (SELECT count(*) FROM unmatched_inventory) AS inventory_unmatched_rows,
       (SELECT count(DISTINCT sku) FROM unmatched_inventory) AS inventory_unmatched_skus,
       (SELECT count(*) FROM held_skus) AS held_skus,
       (SELECT count(*) FROM inventory_value_mismatch) AS value_mismatch_rows,
       (SELECT count(*) FROM negative_margin) AS negative_margin_skus,
       (SELECT count(*) FROM revenue_mismatch) AS revenue_mismatch_rows,
       count(*) FILTER (sale_date < launch_date) AS sales_before_launch_rows
FROM ingest_analysis_ready
