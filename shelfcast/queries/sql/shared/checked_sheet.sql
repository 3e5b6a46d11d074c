-- Every row of the stock sheet, with the reason to refuse it.
WITH measured AS (
    SELECT * REPLACE ($code(sku) AS sku),
           [current_stock, on_order, lead_time_days, unit_cost, price, demand_std, lead_time_demand, review_demand,
            demand_60d, avg_daily_demand] AS measures
    FROM policy_inputs)
SELECT *, CASE
    WHEN sku IS NULL OR list_count(measures) < 10 THEN 'missing_required'
    WHEN list_min(measures) < 0 OR NOT isfinite(list_max(measures)) THEN 'invalid_number'
    WHEN lead_time_days != floor(lead_time_days) OR lead_time_days NOT BETWEEN 1 AND 359 THEN 'out_of_domain'
    WHEN count(*) OVER (PARTITION BY sku) > 1 THEN 'duplicate_sku' END AS reason
FROM measured
