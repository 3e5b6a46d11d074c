-- uses: clean_inventory, review
SELECT sku, review_date, snapshot_date, on_hand, on_order, lead_time_days,
       (review_date - snapshot_date)::INT AS age_days, snapshot_date = review_date AS is_current
FROM clean_inventory JOIN review ON snapshot_date <= review_date
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY snapshot_date DESC) = 1
