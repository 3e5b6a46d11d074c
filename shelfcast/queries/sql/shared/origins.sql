-- The first days of the three folds and of the final forecast.
-- uses: sales_end
SELECT unnest([end_date - 167, end_date - 111, end_date - 55, end_date + 1]) AS origin,
       unnest(['fold', 'fold', 'fold', 'final']) AS fit_kind
FROM sales_end WHERE end_date IS NOT NULL
