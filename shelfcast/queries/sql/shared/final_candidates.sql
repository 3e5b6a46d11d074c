-- The SKUs that are not held, after the last sale, with the flat forecast that they could fall back on.
-- uses: histories, clean_master, held_skus, sales_end
WITH known AS (
    SELECT sku, category, (FROM sales_end) + 1 AS origin, coalesce(history_days, 0) AS history_days,
           newest_first, recent_mean, last_price, revenue
    FROM (FROM histories WHERE fit_kind = 'final') FULL JOIN clean_master USING (sku)
    WHERE sku NOT IN (FROM held_skus) AND (FROM sales_end) IS NOT NULL)
SELECT *, if(category IS NULL, 0, count(recent_mean) OVER peers) AS peer_count,
       if(peer_count > 0, avg(recent_mean) OVER peers, recent_mean) AS fallback_units
FROM known
WINDOW peers AS (PARTITION BY category ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
