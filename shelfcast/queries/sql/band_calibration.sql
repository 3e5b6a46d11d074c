-- uses: fold_days, sales_end
WITH errors AS (
    SELECT 'daily' AS scale, origin, sku, week, actual - baseline AS error FROM fold_days
    UNION ALL SELECT 'weekly', origin, sku, week, sum(actual - baseline) FROM fold_days GROUP BY ALL),
spreads AS (
    SELECT scale, sku, fold.origin, stddev_samp(error) AS spread
    FROM (SELECT DISTINCT scale, sku, origin FROM errors) fold JOIN errors USING (scale, sku)
    WHERE errors.origin < fold.origin GROUP BY ALL),
scores AS (
    SELECT scale, week, origin = (FROM sales_end) - 55 AS is_test, round(abs(error) / spread, 6) AS score
    FROM errors JOIN spreads USING (scale, sku, origin) WHERE spread >= 1e-6),
learnt AS (
    SELECT scale, week, count(*) AS calibration_n, list(score ORDER BY score)[(95 * count(*) + 99) // 100] AS multiplier
    FROM scores WHERE NOT is_test GROUP BY ALL)
SELECT learnt.*, count(score) AS test_n, 100 * avg((score <= 1.96)::INT) AS nominal_coverage_pct,
       100 * avg((score <= multiplier)::INT) AS calibrated_coverage_pct
FROM learnt LEFT JOIN (FROM scores WHERE is_test) USING (scale, week) GROUP BY ALL
