-- uses: clean_sales
SELECT sku, sale_date + 1 AS gap_start, lead(sale_date) OVER (PARTITION BY sku ORDER BY sale_date) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days
FROM clean_sales QUALIFY missing_days > 0
