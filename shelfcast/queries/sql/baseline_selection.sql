-- uses: fold_days, baseline_weekly_backtest
WITH scales AS (
    SELECT 'daily' AS scale, actual AS y, baseline, moving_average FROM fold_days
    UNION ALL SELECT 'weekly', actual, baseline, moving_average FROM baseline_weekly_backtest
    UNION ALL SELECT unnest(['daily', 'weekly']), NULL, NULL, NULL),
scores AS (
    SELECT model, scale,
    -- include: error_measures
    FROM (SELECT *, unnest(['Seasonal naive', 'Moving average (28d)']) AS model,
                 unnest([baseline, moving_average]) AS p FROM scales)
    GROUP BY ALL)
SELECT *, model = (SELECT model FROM scores WHERE scale = 'weekly' ORDER BY wape_pct NULLS LAST, model LIMIT 1)
    AS selected
FROM scores
