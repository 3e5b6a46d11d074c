-- uses: view_decisions
SELECT view_id, sku, current_stock, on_order, lead_time_days, safety_stock, reorder_point, days_of_cover,
       stockout_axis, overstock_axis, flag
FROM view_decisions
