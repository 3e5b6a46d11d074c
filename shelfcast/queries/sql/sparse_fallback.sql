-- uses: final_candidates
SELECT sku, category, history_days, peer_count, fallback_units,
       CASE WHEN peer_count > 0 THEN 'category mean fallback'
            WHEN history_days > 0 THEN 'own-history mean fallback' ELSE 'unsupported' END AS method
FROM final_candidates WHERE history_days < 56
