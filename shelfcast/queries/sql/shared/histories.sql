-- Each SKU's whole history at each origin, newest day first.
-- uses: panel, origins
SELECT origin, fit_kind, sku, count(*) AS history_days, list(units_sold ORDER BY sale_date DESC) AS newest_first,
       avg(units_sold) FILTER (sale_date >= origin - 28) AS recent_mean, arg_max(price, sale_date) AS last_price,
       sum(revenue) AS revenue
FROM panel JOIN origins ON sale_date < origin GROUP BY ALL
