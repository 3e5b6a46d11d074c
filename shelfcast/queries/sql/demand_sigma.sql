-- uses: panel, review
SELECT day.sku, review_date, count(day.units_sold - before.units_sold) AS residual_days,
       stddev_samp(day.units_sold - before.units_sold) AS demand_std
FROM panel day JOIN review ON day.sale_date BETWEEN review_date - 56 AND review_date - 1
LEFT JOIN panel before ON before.sku = day.sku AND before.sale_date = day.sale_date - 7
GROUP BY ALL
