-- The seasonal-naive decision at every eligible reading with enough history, at every service level.
-- uses: eligible_snapshots, panel, clean_master
WITH changes AS (
    SELECT *, units_sold - lag(units_sold, 7) OVER (PARTITION BY sku ORDER BY sale_date) AS change FROM panel),
readings AS (
    SELECT sku, snapshot_date, on_hand AS current_stock, on_order, lead_time_days,
           stddev_samp(change) FILTER (sale_date >= snapshot_date - 56) AS demand_std,
           list(units_sold ORDER BY sale_date) FILTER (sale_date >= snapshot_date - 7) AS last_week
    FROM eligible_snapshots JOIN changes USING (sku) WHERE sale_date < snapshot_date
    GROUP BY ALL HAVING count(*) >= 9),
inputs AS (
    SELECT readings.* EXCLUDE (last_week), cost_price AS unit_cost, selling_price AS price,
           round(list_sum(repeat(last_week, 53)[:lead_time_days]), 6) AS lead_time_demand,
           round(list_sum(repeat(last_week, 53)[:lead_time_days + 7]), 6) AS review_demand,
           round(list_sum(repeat(last_week, 53)[:60]), 6) AS demand_60d,
           list_avg(repeat(last_week, 53)[:horizon]) AS avg_daily_demand
    FROM readings JOIN clean_master USING (sku)
    JOIN (SELECT snapshot_date, greatest(max(lead_time_days) + 7, 60) AS horizon FROM eligible_snapshots GROUP BY ALL)
        USING (snapshot_date))
-- include: policy_rules
