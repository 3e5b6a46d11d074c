-- Every raw stock reading, parsed, with the first rule that it breaks.
WITH parsed AS (
    SELECT $code(sku) AS sku, $date(snapshot_date) AS snapshot_date, $number(current_stock) AS on_hand,
           $number(on_order) AS on_order, $number(lead_time_days) AS lead_time_days,
           $number(inventory_value) AS inventory_value, $number(provider_safety_stock) AS provider_safety_stock,
           $number(provider_reorder_point) AS provider_reorder_point, received_at,
           $label(snapshot_date) AS date_text,
           $label(sku) || $label(snapshot_date) || $label(current_stock) || $label(on_order)
               || $label(lead_time_days) IS NULL AS has_blank
    FROM inventory_snapshots)
SELECT *, CASE
    WHEN has_blank THEN 'missing_required'
    WHEN snapshot_date IS NULL THEN 'invalid_date'
    WHEN (on_hand >= 0 AND on_order >= 0 AND lead_time_days >= 0) IS NOT TRUE THEN 'invalid_number'
    WHEN lead_time_days != floor(lead_time_days) OR lead_time_days NOT BETWEEN 1 AND 359 THEN 'out_of_domain'
    END AS reason
FROM parsed
