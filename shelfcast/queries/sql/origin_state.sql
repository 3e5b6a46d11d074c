-- uses: forecast_skus
SELECT sku, origin, history_days, coalesce(last_price, 0) AS last_price,
       list_reverse(list_resize(coalesce(newest_first, []), 28, fallback_units)) AS recent_units
FROM forecast_skus
