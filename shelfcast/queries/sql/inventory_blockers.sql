-- uses: sku_codes, review, held_skus, panel, eligible_snapshots
SELECT * FROM (
    SELECT sku, (FROM review) AS review_date, CASE
        WHEN (FROM review) IS NULL THEN 'no_review_date'
        WHEN sku IN (FROM held_skus) THEN 'held_series'
        WHEN sku NOT IN (SELECT sku FROM panel WHERE sale_date < (FROM review) GROUP BY sku HAVING count(*) >= 9)
            THEN 'no_error_history'
        WHEN sku NOT IN (SELECT sku FROM eligible_snapshots WHERE snapshot_date = (FROM review))
            THEN 'missing_snapshot' END AS reason
    FROM sku_codes)
WHERE reason IS NOT NULL
