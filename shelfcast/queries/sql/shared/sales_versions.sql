-- The distinct valid sales rows, with their copies and the number of versions of their key.
-- uses: checked_sales
SELECT *, count(*) OVER (PARTITION BY sku, sale_date) AS versions
FROM (SELECT sku, sale_date, units_sold, revenue, price, promotion::INT AS promotion, currency, count(*) AS copies
      FROM checked_sales WHERE reason IS NULL GROUP BY ALL)
