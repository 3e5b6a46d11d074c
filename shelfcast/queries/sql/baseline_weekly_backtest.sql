-- uses: fold_days
SELECT origin, sku, week, min(forecast_date) AS week_start, max(forecast_date) AS week_end,
       sum(actual) AS actual, sum(baseline) AS baseline, sum(moving_average) AS moving_average
FROM fold_days GROUP BY ALL
