-- uses: request_entries, score_request_check, baseline_planning_run, sales_end, review
SELECT request_id, 'XTS' AS currency, (FROM sales_end) AS as_of, (FROM review) AS risk_as_of,
       'Historical snapshot review; not current stock' AS risk_scope, count(flag) AS scored_skus,
       coalesce(list(sku ORDER BY hist_revenue DESC, sku) FILTER (flag IS NULL), []) AS unavailable_risk_skus
FROM request_entries JOIN score_request_check USING (request_id) JOIN baseline_planning_run USING (sku)
WHERE verdict = 'accepted' GROUP BY request_id
