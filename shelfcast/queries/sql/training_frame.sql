-- uses: panel, sku_codes
SELECT sku, sale_date, sku_code, (isodow(sale_date) - 1)::INT AS dow, month(sale_date)::INT AS month,
       dayofyear(sale_date)::INT AS doy, (dow >= 5)::INT AS is_weekend, promotion AS promo, price,
       earlier[-7] AS lag_7, earlier[-14] AS lag_14, earlier[-28] AS lag_28, list_avg(earlier[-7:]) AS roll_mean_7,
       list_avg(earlier) AS roll_mean_28, list_stddev_samp(earlier) AS roll_std_28, units_sold
FROM (SELECT *, list(units_sold) OVER (
          PARTITION BY sku ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
      FROM panel)
JOIN sku_codes USING (sku) WHERE len(earlier) = 28
