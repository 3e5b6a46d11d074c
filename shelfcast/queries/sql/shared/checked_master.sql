-- Every raw product row, parsed, with the first rule that it breaks.
WITH parsed AS (
    SELECT $code(sku) AS sku, $label(product_name) AS product_name, $label(category) AS category,
           $label(subcategory) AS subcategory, $date(launch_date) AS launch_date,
           $number(cost_price) AS cost_price, $number(selling_price) AS selling_price,
           $number(gross_margin_per_unit) AS gross_margin_per_unit, $label(launch_date) AS date_text,
           $label(sku) || $label(category) || $label(launch_date) || $label(cost_price)
               || $label(selling_price) IS NULL AS has_blank
    FROM sku_master)
SELECT *, CASE
    WHEN has_blank THEN 'missing_required'
    WHEN launch_date IS NULL THEN 'invalid_date'
    WHEN (cost_price >= 0 AND selling_price >= 0) IS NOT TRUE THEN 'invalid_number' END AS reason
FROM parsed
