-- The clean forecasts of the planners.
SELECT * FROM (
    SELECT DISTINCT origin, $code(sku) AS sku, forecast_date, planned_units FROM planner_forecasts
    WHERE origin IS NOT NULL AND forecast_date IS NOT NULL AND planned_units >= 0 AND isfinite(planned_units))
WHERE sku IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY origin, sku, forecast_date) = 1
