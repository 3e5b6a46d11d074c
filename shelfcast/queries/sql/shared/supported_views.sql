-- The saved views that have a supported service level, with their filters normalised.
SELECT view_id, coalesce(service_level, 0.95) AS view_level, $label(category) AS wanted_category,
       $code(sku) AS wanted_sku, $label(abc_class) AS wanted_class, $label(risk_flag) AS wanted_flag
FROM dashboard_views WHERE view_level IN (0.90, 0.95, 0.97, 0.99)
