-- The distinct valid calendar rows, with their copies and the number of versions of their key.
-- uses: checked_calendar
SELECT *, count(*) OVER (PARTITION BY cal_date) AS versions
FROM (SELECT cal_date, is_weekend::INT AS is_weekend, is_holiday::INT AS is_holiday, holiday_name,
             promotion_event, count(*) AS copies
      FROM checked_calendar WHERE reason IS NULL GROUP BY ALL)
