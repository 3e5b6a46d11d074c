-- The distinct normalised entries of each lookup request.
SELECT DISTINCT request_id, coalesce(service_level, 0.95) AS service_level, $code(entry) AS sku
FROM (SELECT *, unnest(if(len(skus) > 0, skus, [NULL])) AS entry FROM score_requests)
