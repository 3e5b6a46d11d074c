-- uses: sheet_decisions
SELECT sku, inventory_position, safety_stock, reorder_point, days_of_cover
FROM sheet_decisions WHERE service_level_pct = 95
