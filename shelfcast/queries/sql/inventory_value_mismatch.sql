-- uses: clean_inventory, clean_master
SELECT sku, snapshot_date, on_hand, cost_price, inventory_value, on_hand * cost_price AS expected_value,
       inventory_value - expected_value AS difference
FROM clean_inventory JOIN clean_master USING (sku) WHERE abs(difference) > 0.02
