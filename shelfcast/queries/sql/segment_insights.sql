-- uses: planning_view, clean_sales, sales_end
WITH sold AS (SELECT view_id, clean_sales.* FROM planning_view JOIN clean_sales USING (sku))
SELECT view_id, 'daily_units' AS measure, sale_date::VARCHAR AS label, sum(units_sold) AS amount FROM sold GROUP BY ALL
UNION ALL SELECT view_id, 'weekday_mean', dayname(sale_date), avg(units_sold) FROM sold GROUP BY ALL
UNION ALL SELECT view_id, 'month_mean', month(sale_date)::VARCHAR, avg(units_sold) FROM sold GROUP BY ALL
UNION ALL (
    SELECT view_id, 'top_mover', sku, sum(units_sold) AS amount FROM sold WHERE sale_date > (FROM sales_end) - 28
    GROUP BY view_id, sku QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY round(amount, 9) DESC, sku) <= 15)
UNION ALL
SELECT view_id, 'promotion_lift_pct', 'all',
       100 * (avg(units_sold) FILTER (promotion = 1) / avg(units_sold) FILTER (promotion = 0) - 1)
FROM sold GROUP BY view_id HAVING max(promotion) = 1 AND avg(units_sold) FILTER (promotion = 0) > 0
