-- uses: fold_days, baseline_weekly_backtest
SELECT sku, count(*) AS backtest_days, stddev_samp(actual - baseline) AS daily_error_std,
       (SELECT stddev_samp(w.actual - w.baseline) FROM baseline_weekly_backtest w WHERE w.sku = fold_days.sku)
           AS weekly_error_std,
       100 * sum(abs(actual - baseline)) / nullif(sum(actual), 0) AS wape_pct
FROM fold_days GROUP BY sku
