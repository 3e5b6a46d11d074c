-- uses: issued_forecasts, clean_inventory
SELECT origin, sku, len(units) AS forecast_days, lead_time_days,
       CASE WHEN lead_time_days IS NULL THEN 'missing_snapshot'
            WHEN forecast_days < 60 OR forecast_days < lead_time_days + 7 THEN 'forecast_too_short' END AS blocker,
       if(blocker IS NULL, round(list_sum(units[:lead_time_days]), 6), NULL) AS lead_time_demand,
       if(blocker IS NULL, round(list_sum(units[:lead_time_days + 7]), 6), NULL) AS review_demand,
       if(blocker IS NULL, round(list_sum(units[:60]), 6), NULL) AS demand_60d
FROM (SELECT origin, sku, list(planned_units ORDER BY forecast_date) AS units FROM issued_forecasts GROUP BY ALL)
LEFT JOIN (SELECT *, snapshot_date AS origin FROM clean_inventory) USING (origin, sku)
