-- The distinct valid stock readings, with their copies and the number of versions of their key.
-- uses: checked_snapshots
SELECT *, count(*) OVER (PARTITION BY sku, snapshot_date) AS versions
FROM (SELECT sku, snapshot_date, on_hand, on_order, lead_time_days::INT AS lead_time_days, inventory_value,
             provider_safety_stock, provider_reorder_point, count(*) AS copies
      FROM checked_snapshots WHERE reason IS NULL GROUP BY ALL)
