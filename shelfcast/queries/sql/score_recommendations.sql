-- uses: request_entries, score_request_check, review_decisions
SELECT request_id, sku, service_level,
       row_number() OVER (PARTITION BY request_id ORDER BY urgency, revenue_at_stake DESC, sku) AS action_rank,
       snapshot_date, current_stock, on_order, lead_time_days, unit_cost, price, demand_std, avg_daily_demand,
       lead_time_demand, review_demand, demand_60d, inventory_position, safety_stock, reorder_point, days_of_cover,
       stockout_gap, immediate_shortfall_units, excess_units, incoming_excess_units, receipt_timing_warning, flag,
       stockout_axis, overstock_axis, target_replenishment_qty, recommended_order_qty, clearance_review_units,
       order_value, excess_inventory_value, lead_time_revenue_exposure, receipt_delay_revenue_exposure,
       revenue_at_stake, priority, action
FROM request_entries JOIN score_request_check USING (request_id) JOIN review_decisions USING (sku, service_level)
WHERE verdict = 'accepted'
