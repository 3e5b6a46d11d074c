-- uses: categorised_sales
SELECT category, sale_date, count(*) AS skus, sum(units_sold) AS units, sum(revenue) AS revenue
FROM categorised_sales GROUP BY ALL
