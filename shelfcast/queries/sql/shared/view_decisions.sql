-- The decisions of each view's scored SKUs, at the view's service level.
-- uses: planning_view, supported_views, review_decisions
SELECT view_id, review_decisions.*
FROM planning_view JOIN supported_views USING (view_id) JOIN review_decisions USING (sku)
WHERE service_level = view_level
