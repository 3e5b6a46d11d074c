-- Both baselines against actual demand on every day of every fold.
-- uses: histories, panel
SELECT origin, sku, sale_date AS forecast_date, ((sale_date - origin) // 7 + 1)::INT AS week, units_sold AS actual,
       if(history_days >= 7, newest_first[7 - (sale_date - origin) % 7], recent_mean) AS baseline,
       recent_mean AS moving_average
FROM histories JOIN panel USING (sku)
WHERE fit_kind = 'fold' AND sale_date BETWEEN origin AND origin + 55
