-- uses: supported_views, planning_view
SELECT view_id, count(sku) AS products, coalesce(sum(forecast_56d_units), 0) AS forecast_units,
       count(*) FILTER (flag = 'Reorder now') AS reorder_skus,
       count(*) FILTER (flag = 'Markdown / clear') AS clearance_skus
FROM supported_views LEFT JOIN planning_view USING (view_id) GROUP BY view_id
