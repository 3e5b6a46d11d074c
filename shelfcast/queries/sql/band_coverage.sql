-- uses: fold_days, sales_end, clean_master
WITH sized AS (
    SELECT sku, stddev_samp(actual - baseline) AS s FROM fold_days WHERE origin < (FROM sales_end) - 55 GROUP BY sku)
SELECT coalesce(category, 'Category unavailable') AS category, count(*) AS sku_days,
       count(*) FILTER (actual < greatest(baseline - 1.96 * s, 0)) AS below_band,
       count(*) FILTER (actual > baseline + 1.96 * s) AS above_band,
       100 * (sku_days - below_band - above_band) / sku_days AS coverage_pct
FROM fold_days JOIN sized USING (sku) LEFT JOIN clean_master USING (sku)
WHERE origin = (FROM sales_end) - 55 GROUP BY 1
