-- uses: review_decisions
SELECT sku, snapshot_date, current_stock, on_order, lead_time_days, unit_cost, price, demand_std, lead_time_demand,
       review_demand, demand_60d, safety_stock, reorder_point, stockout_gap, excess_units, flag, priority,
       recommended_order_qty, clearance_review_units, order_value, excess_inventory_value, revenue_at_stake, action
FROM review_decisions WHERE service_level_pct = 95
