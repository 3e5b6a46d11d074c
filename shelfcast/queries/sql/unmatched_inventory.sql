-- uses: clean_inventory, clean_master
SELECT sku, snapshot_date, on_hand, on_order, lead_time_days, inventory_value
FROM clean_inventory ANTI JOIN clean_master USING (sku)
