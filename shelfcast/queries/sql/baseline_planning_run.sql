-- uses: forecast_skus, clean_inventory, abc_classes, sku_error_profile, baseline_stock_review
WITH paths AS (
    SELECT *, (SELECT greatest(max(lead_time_days) + 7, 60) FROM clean_inventory) AS horizon,
           if(history_days >= 7, repeat(list_reverse(newest_first[:7]), 53), repeat([fallback_units], 366)) AS path
    FROM forecast_skus)
SELECT sku, category, history_days < 56 AS low_confidence, last_price, hist_revenue, abc_class,
       list_sum(path[:56]) AS forecast_56d_units, list_avg(path[:horizon]) AS forecast_avg_daily_demand,
       daily_error_std AS forecast_error_std, wape_pct, flag IS NOT NULL AS inventory_available, current_stock,
       flag, recommended_order_qty
FROM paths JOIN abc_classes USING (sku)
LEFT JOIN sku_error_profile USING (sku) LEFT JOIN baseline_stock_review USING (sku)
