-- uses: sheet_decisions
SELECT sku, stockout_gap, immediate_shortfall_units, excess_units, incoming_excess_units, receipt_timing_warning,
       flag, stockout_axis, overstock_axis
FROM sheet_decisions WHERE service_level_pct = 95
