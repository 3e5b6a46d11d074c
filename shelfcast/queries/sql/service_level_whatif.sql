-- uses: sheet_decisions
SELECT sku, service_level_pct, safety_stock, reorder_point, flag, priority, recommended_order_qty, order_value,
       flag != max(if(service_level_pct = 95, flag, NULL)) OVER (PARTITION BY sku) AS flag_changed
FROM sheet_decisions
