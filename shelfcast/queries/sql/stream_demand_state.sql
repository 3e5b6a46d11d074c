-- uses: sales_restatement_merge
WITH recent AS (
    SELECT sku, max(sale_date) AS last_date, arg_max(price, sale_date) AS last_price,
           list(units_sold) FILTER (age < 7) AS one_week, list(units_sold) FILTER (age < 28) AS four_weeks
    FROM (SELECT *, max(sale_date) OVER (PARTITION BY sku) - sale_date AS age FROM sales_restatement_merge)
    GROUP BY sku)
SELECT sku, last_date, last_price, len(four_weeks)::INT AS days_present,
       if(len(one_week) = 7, list_avg(one_week), NULL) AS roll_mean_7,
       if(days_present = 28, list_avg(four_weeks), NULL) AS roll_mean_28,
       if(days_present = 28, list_stddev_samp(four_weeks), NULL) AS roll_std_28
FROM recent
