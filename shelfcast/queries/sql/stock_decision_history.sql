-- uses: naive_decisions
SELECT sku, snapshot_date, current_stock, reorder_point, flag,
       lag(flag) OVER (PARTITION BY sku ORDER BY snapshot_date) AS previous_flag, recommended_order_qty,
       revenue_at_stake
FROM naive_decisions WHERE service_level_pct = 95
