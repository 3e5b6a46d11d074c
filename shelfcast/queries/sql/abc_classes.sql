-- uses: forecast_skus
SELECT sku, hist_revenue, row_number() OVER ranked AS revenue_rank,
       coalesce((sum(cents) OVER ranked - cents) / nullif(sum(cents) OVER (), 0), 1) AS share_before,
       CASE WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT sku, round(coalesce(revenue, 0), 2) AS hist_revenue, (hist_revenue * 100)::HUGEINT AS cents
      FROM forecast_skus)
WINDOW ranked AS (ORDER BY hist_revenue DESC, sku)
