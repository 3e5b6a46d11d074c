-- uses: checked_sales
SELECT sku, sale_date, units_sold, revenue, price, promotion::INT AS promotion,
       min(received_at) OVER (PARTITION BY sku, sale_date) AS first_received_at, received_at AS last_received_at
FROM checked_sales WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY sku, sale_date ORDER BY received_at DESC, units_sold DESC, revenue DESC, price DESC, promotion DESC) = 1
