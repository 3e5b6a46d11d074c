-- uses: sheet_decisions
SELECT service_level_pct, count(sku) AS skus, count(*) FILTER (flag = 'Reorder now') AS reorder_skus,
       count(*) FILTER (flag = 'Markdown / clear') AS clearance_skus,
       count(*) FILTER (flag = 'Watch / volatile') AS watch_skus,
       coalesce(sum(order_value), 0) AS order_value,
       coalesce(sum(excess_inventory_value), 0) AS excess_inventory_value,
       coalesce(sum(lead_time_revenue_exposure), 0) AS lead_time_revenue_exposure,
       coalesce(sum(receipt_delay_revenue_exposure), 0) AS receipt_delay_revenue_exposure
FROM (SELECT unnest([90, 95, 97, 99]) AS service_level_pct) LEFT JOIN sheet_decisions USING (service_level_pct)
GROUP BY ALL
