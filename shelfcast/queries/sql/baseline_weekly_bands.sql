-- uses: baseline_forecasts, sku_error_profile
SELECT weeks.*, if(weekly_error_std IS NULL, NULL, greatest(forecast - 1.96 * weekly_error_std, 0)) AS lower,
       forecast + 1.96 * weekly_error_std AS upper
FROM (SELECT sku, ((forecast_date - origin) // 7 + 1)::INT AS week, min(forecast_date) AS week_start,
             max(forecast_date) AS week_end, sum(baseline) AS forecast
      FROM baseline_forecasts GROUP BY ALL) AS weeks
LEFT JOIN sku_error_profile USING (sku)
