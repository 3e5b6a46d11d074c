-- uses: forecast_skus
SELECT category_no, category, row_number() OVER (PARTITION BY category_no ORDER BY sku) AS sku_no, sku
FROM (SELECT dense_rank() OVER (ORDER BY category) AS category_no, category, sku
      FROM forecast_skus WHERE category IS NOT NULL
      UNION ALL SELECT 0, 'All categories', sku FROM forecast_skus)
