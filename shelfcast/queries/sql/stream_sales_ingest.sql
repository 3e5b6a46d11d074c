-- uses: checked_sales, clean_sales
SELECT sku, sale_date, if(units_sold IS NULL, 'conflict', 'clean') AS status, units_sold, revenue, price, promotion,
       copies, (arrived - sale_date)::INT AS arrival_lag_days
FROM (SELECT sku, sale_date, count(*) AS copies, min(received_at)::DATE AS arrived
      FROM checked_sales WHERE reason IS NULL GROUP BY ALL)
LEFT JOIN clean_sales USING (sku, sale_date)
