-- uses: forecast_skus
SELECT sku, origin + step::INT AS forecast_date, origin,
       if(history_days >= 7, newest_first[7 - step % 7], fallback_units) AS baseline,
       coalesce(recent_mean, fallback_units) AS moving_average
FROM (SELECT *, unnest(range(56)) AS step FROM forecast_skus)
