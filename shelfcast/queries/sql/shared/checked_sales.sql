-- Every raw sales row, parsed, with the first rule that it breaks.
WITH parsed AS (
    SELECT $code(sku) AS sku, $date(sale_date) AS sale_date, $number(units_sold) AS units_sold,
           $number(revenue) AS revenue, $number(price) AS price, $number(promotion) AS promotion,
           $code(currency) AS currency, received_at, $label(sale_date) AS date_text,
           $label(sku) || $label(sale_date) || $label(units_sold) || $label(revenue) || $label(price)
               || $label(promotion) IS NULL AS has_blank
    FROM sales_daily)
SELECT *, CASE
    WHEN has_blank THEN 'missing_required'
    WHEN sale_date IS NULL THEN 'invalid_date'
    WHEN (units_sold >= 0 AND revenue >= 0 AND price >= 0 AND promotion >= 0) IS NOT TRUE THEN 'invalid_number'
    WHEN promotion NOT IN (0, 1) THEN 'out_of_domain' END AS reason
FROM parsed
