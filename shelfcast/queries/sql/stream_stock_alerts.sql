-- uses: checked_snapshots, sheet_decisions
SELECT DISTINCT sku, snapshot_date, on_hand, on_order, reorder_point,
       greatest(reorder_point - (on_hand + on_order), 0) AS stockout_gap,
       greatest(on_hand - demand_60d, 0) AS excess_units,
       CASE WHEN excess_units = 0 THEN 'Reorder now' WHEN stockout_gap = 0 THEN 'Markdown / clear'
            ELSE 'Watch / volatile' END AS flag
FROM checked_snapshots
JOIN (SELECT sku, reorder_point, demand_60d FROM sheet_decisions WHERE service_level_pct = 95) USING (sku)
WHERE reason IS NULL AND (stockout_gap > 0 OR excess_units > 0)
