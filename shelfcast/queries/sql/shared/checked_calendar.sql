-- Every raw calendar row, parsed, with the first rule that it breaks.
WITH parsed AS (
    SELECT $date(cal_date) AS cal_date, $number(is_weekend) AS is_weekend, $number(is_holiday) AS is_holiday,
           $label(holiday_name) AS holiday_name, $label(promotion_event) AS promotion_event,
           $label(cal_date) AS date_text
    FROM retail_calendar)
SELECT *, CASE
    WHEN date_text IS NULL THEN 'missing_required'
    WHEN cal_date IS NULL THEN 'invalid_date'
    WHEN (is_weekend IN (0, 1) AND is_holiday IN (0, 1)) IS NOT TRUE THEN 'out_of_domain' END AS reason
FROM parsed
