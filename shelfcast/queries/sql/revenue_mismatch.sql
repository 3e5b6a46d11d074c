-- uses: clean_sales
SELECT sku, sale_date, units_sold, price, revenue, revenue - units_sold * price AS difference
FROM clean_sales WHERE abs(difference) > 0.02
