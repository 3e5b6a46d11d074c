-- uses: sheet_decisions
SELECT sku, row_number() OVER (ORDER BY urgency, revenue_at_stake DESC, sku) AS action_rank, priority, flag,
       recommended_order_qty, clearance_review_units, revenue_at_stake, action
FROM sheet_decisions WHERE service_level_pct = 95
