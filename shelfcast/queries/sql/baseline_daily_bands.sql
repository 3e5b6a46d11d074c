-- uses: baseline_forecasts, sku_error_profile
SELECT sku, forecast_date, baseline AS forecast,
       if(daily_error_std IS NULL, NULL, greatest(baseline - 1.96 * daily_error_std, 0)) AS lower,
       baseline + 1.96 * daily_error_std AS upper
FROM baseline_forecasts LEFT JOIN sku_error_profile USING (sku)
