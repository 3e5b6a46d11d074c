-- The clean promotion plan.
SELECT * FROM (SELECT DISTINCT $code(sku) AS sku, plan_date, promo FROM promotion_plan WHERE promo IN (0, 1))
QUALIFY count(*) OVER (PARTITION BY sku, plan_date) = 1
