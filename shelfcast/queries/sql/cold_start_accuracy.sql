-- uses: cold_start_validation
SELECT category, history_days, count(*) AS launches,
       100 * sum(abs(peer_units - actual_units)) / nullif(sum(actual_units), 0) AS peer_wape_pct,
       100 * sum(peer_units - actual_units) / nullif(sum(actual_units), 0) AS peer_bias_pct,
       100 * sum(abs(own_units - actual_units)) / nullif(sum(actual_units), 0) AS own_wape_pct,
       100 * sum(own_units - actual_units) / nullif(sum(actual_units), 0) AS own_bias_pct
FROM cold_start_validation WHERE peer_units IS NOT NULL AND own_units IS NOT NULL GROUP BY ALL
