-- uses: origin_state, sku_codes, clean_plan
SELECT state.sku, origin AS forecast_date, sku_code, (isodow(origin) - 1)::INT AS dow, month(origin)::INT AS month,
       dayofyear(origin)::INT AS doy, (dow >= 5)::INT AS is_weekend, coalesce(promo, 0) AS promo,
       last_price AS price, recent_units[-7] AS lag_7, recent_units[-14] AS lag_14, recent_units[-28] AS lag_28,
       list_avg(recent_units[-7:]) AS roll_mean_7, list_avg(recent_units) AS roll_mean_28,
       list_stddev_samp(recent_units) AS roll_std_28
FROM origin_state state JOIN sku_codes USING (sku)
LEFT JOIN clean_plan ON clean_plan.sku = state.sku AND plan_date = origin
