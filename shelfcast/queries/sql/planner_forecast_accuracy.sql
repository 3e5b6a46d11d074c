-- uses: issued_forecasts, clean_sales
WITH pairs AS (
    SELECT origin, f.sku, (forecast_date - origin) // 7 AS week, units_sold AS y, planned_units AS p
    FROM issued_forecasts f JOIN clean_sales s ON s.sku = f.sku AND sale_date = forecast_date
    WHERE forecast_date >= origin)
SELECT origin, scale,
-- include: error_measures
FROM (SELECT origin, 'daily' AS scale, y, p FROM pairs
      UNION ALL SELECT origin, 'weekly', sum(y), sum(p) FROM pairs GROUP BY origin, sku, week)
GROUP BY ALL
