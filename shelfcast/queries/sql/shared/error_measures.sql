-- The accuracy of forecasts p against actuals y, as a list of aggregates.
count(y) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
100 * sum(abs(y - p)) / nullif(sum(y), 0) AS wape_pct, 100 * sum(p - y) / nullif(sum(y), 0) AS bias_pct,
100 * avg(abs(y - p) / nullif(y, 0)) AS mape_pct
