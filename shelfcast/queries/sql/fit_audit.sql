-- uses: origins, panel
SELECT origin, fit_kind, max(sale_date) AS train_max_date, count(sku) AS train_rows,
       count(DISTINCT sku) AS train_skus, count(*) FILTER (day_no > 28) AS feature_rows,
       feature_rows >= 30 AS model_fitted
FROM origins
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY sale_date) AS day_no FROM panel)
    ON sale_date < origin
GROUP BY origin, fit_kind
