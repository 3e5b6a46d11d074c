-- uses: clean_inventory, clean_master, sales_end, panel, naive_decisions
WITH dates AS (
    SELECT DISTINCT snapshot_date FROM clean_inventory SEMI JOIN clean_master USING (sku)
    WHERE snapshot_date < (FROM sales_end) ORDER BY snapshot_date DESC LIMIT 3),
flags AS (
    SELECT snapshot_date, sku,
           unnest(['lead_time_sales_exceed_position', 'on_hand_exceeds_next_60d_sales']) AS proxy,
           current_stock AS on_hand, inventory_position, unnest([lead_time_days, 60]) AS window_days,
           unnest([stockout_gap > 0, excess_units > 0]) AS predicted
    FROM naive_decisions JOIN dates USING (snapshot_date)
    WHERE service_level_pct = 95 AND snapshot_date - (SELECT min(sale_date) FROM panel) >= 56),
observed AS (
    SELECT flags.*, sum(units_sold) AS observed_units
    FROM flags JOIN panel USING (sku) WHERE sale_date >= snapshot_date AND sale_date < snapshot_date + window_days
    GROUP BY ALL HAVING count(*) = any_value(window_days))
SELECT * EXCLUDE (predicted),
       if(proxy LIKE 'lead%', observed_units > inventory_position, on_hand > observed_units) AS observed_proxy,
       predicted
FROM observed
