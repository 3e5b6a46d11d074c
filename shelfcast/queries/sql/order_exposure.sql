-- uses: sheet_decisions
SELECT sku, target_replenishment_qty, recommended_order_qty, clearance_review_units, order_value,
       excess_inventory_value, lead_time_revenue_exposure, receipt_delay_revenue_exposure, revenue_at_stake
FROM sheet_decisions WHERE service_level_pct = 95
