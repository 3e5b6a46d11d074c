-- The SKUs that get a forecast after the last sale.
-- uses: final_candidates
SELECT * FROM final_candidates WHERE fallback_units IS NOT NULL
