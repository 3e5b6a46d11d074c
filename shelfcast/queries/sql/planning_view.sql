-- uses: supported_views, baseline_planning_run, review_decisions
SELECT view_id, run.sku, category, abc_class, coalesce(decision.flag, 'Unavailable') AS flag, forecast_56d_units
FROM supported_views
JOIN baseline_planning_run run
    ON (wanted_category IS NULL OR wanted_category = category)
    AND coalesce(wanted_sku, run.sku) = run.sku AND coalesce(wanted_class, abc_class) = abc_class
LEFT JOIN review_decisions decision ON decision.sku = run.sku AND service_level = view_level
WHERE wanted_flag IS NULL OR wanted_flag = coalesce(decision.flag, 'Unavailable')
