-- uses: request_entries, forecast_skus
SELECT request_id,
       CASE WHEN count(sku) < count(*) THEN 'bad_list'
            WHEN any_value(service_level) NOT IN (0.90, 0.95, 0.97, 0.99) THEN 'unsupported_level'
            WHEN count(origin) < count(sku) THEN 'unknown_sku' ELSE 'accepted' END AS verdict,
       count(sku) AS requested_skus, count(sku) - count(origin) AS unknown_skus
FROM request_entries LEFT JOIN forecast_skus USING (sku) GROUP BY request_id
