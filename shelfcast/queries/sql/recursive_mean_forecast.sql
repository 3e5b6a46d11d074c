-- uses: forecast_skus
WITH RECURSIVE rolled AS (
    SELECT sku, 0 AS step, newest_first[:7] AS last_week FROM forecast_skus
    UNION ALL
    SELECT sku, step + 1, list_prepend(list_avg(last_week), last_week[:6]) FROM rolled WHERE step < 56)
SELECT sku, origin + step - 1 AS forecast_date, step,
       if(history_days < 56, fallback_units, last_week[1]) AS forecast, history_days < 56 AS low_confidence
FROM rolled JOIN forecast_skus USING (sku) WHERE step > 0
