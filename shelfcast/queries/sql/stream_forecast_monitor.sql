-- uses: issued_forecasts, sales_restatement_merge
SELECT origin, f.sku, count(*) AS days_scored, round(sum(units_sold), 6) AS actual_units,
       round(sum(planned_units), 6) AS forecast_units,
       round(sum(abs(units_sold - planned_units)), 6) AS absolute_error,
       100 * absolute_error / nullif(actual_units, 0) AS wape_pct,
       100 * (forecast_units - actual_units) / nullif(actual_units, 0) AS bias_pct
FROM issued_forecasts f JOIN sales_restatement_merge s ON s.sku = f.sku AND sale_date = forecast_date
WHERE origin <= forecast_date GROUP BY origin, f.sku
