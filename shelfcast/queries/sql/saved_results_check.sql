WITH stored AS (SELECT * REPLACE ($code(sku) AS sku) FROM planner_forecasts),
complete AS (SELECT * FROM stored WHERE origin IS NOT NULL AND sku IS NOT NULL AND forecast_date IS NOT NULL),
listed AS (SELECT $code(sku) AS code, count(*) AS times FROM policy_inputs WHERE code IS NOT NULL GROUP BY 1)
SELECT *, violations = 0 AS passed FROM (
    SELECT 'empty_table' AS check_name,
           (NOT EXISTS (FROM planner_forecasts))::BIGINT + (NOT EXISTS (FROM policy_inputs))::BIGINT AS violations
    UNION ALL SELECT 'missing_forecast_key', (SELECT count(*) FROM stored) - (SELECT count(*) FROM complete)
    UNION ALL SELECT 'duplicate_forecast_key', count(*)
        FROM (SELECT 1 FROM complete GROUP BY origin, sku, forecast_date HAVING count(*) > 1)
    UNION ALL SELECT 'invalid_forecast', count(*)
        FROM stored WHERE (isfinite(planned_units) AND planned_units >= 0) IS NOT TRUE
    UNION ALL SELECT 'duplicate_sku', count(*) FROM listed WHERE times > 1
    UNION ALL SELECT 'sku_without_forecast', count(*)
        FROM listed ANTI JOIN (FROM stored WHERE origin = (SELECT max(origin) FROM stored)) ON sku = code)
