-- uses: checked_snapshots
SELECT sku, snapshot_date, on_hand, on_order, lead_time_days::INT AS lead_time_days,
       on_hand + on_order AS inventory_position, received_at
FROM checked_snapshots WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY sku ORDER BY snapshot_date DESC, received_at DESC, on_hand DESC, on_order DESC, lead_time_days DESC) = 1
