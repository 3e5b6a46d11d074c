-- uses: view_decisions
SELECT view_id, sku,
       row_number() OVER (PARTITION BY view_id ORDER BY urgency, revenue_at_stake DESC, sku) AS action_rank,
       priority, flag, recommended_order_qty, clearance_review_units, order_value, excess_inventory_value,
       lead_time_revenue_exposure, receipt_delay_revenue_exposure, action
FROM view_decisions
