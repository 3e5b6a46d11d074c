-- uses: request_entries, score_request_check, baseline_daily_bands, review_decisions, sales_end, review
SELECT request_id, sku, forecast_date, forecast, lower, upper, service_level, flag IS NOT NULL AS risk_available,
       safety_stock, flag, priority, recommended_order_qty, (FROM sales_end) AS as_of, (FROM review) AS risk_as_of
FROM request_entries JOIN score_request_check USING (request_id) JOIN baseline_daily_bands USING (sku)
LEFT JOIN review_decisions USING (sku, service_level)
WHERE verdict = 'accepted'
