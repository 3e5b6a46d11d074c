-- uses: categorised_sales
SELECT category, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sku_days,
       count(DISTINCT sku) AS observed_skus, count(DISTINCT sku) FILTER (units_sold > 0) AS selling_skus
FROM categorised_sales GROUP BY ALL
