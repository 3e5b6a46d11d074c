-- uses: request_entries, fold_days, baseline_daily_bands, baseline_weekly_bands, sales_end
SELECT * FROM (
    SELECT d.sku, forecast_date, 'future' AS row_type, (FROM sales_end) + 1 AS origin, NULL::DOUBLE AS actual,
           d.forecast, d.lower, d.upper, w.forecast AS week_forecast, w.lower AS week_lower, w.upper AS week_upper
    FROM baseline_daily_bands d
    JOIN baseline_weekly_bands w ON w.sku = d.sku AND forecast_date BETWEEN week_start AND week_end
    UNION ALL BY NAME
    SELECT sku, forecast_date, 'backtest' AS row_type, origin, actual, baseline AS forecast FROM fold_days)
SEMI JOIN request_entries USING (sku)
