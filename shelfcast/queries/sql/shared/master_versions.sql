-- The distinct valid product rows, with their copies and the number of versions of their key.
-- uses: checked_master
SELECT *, count(*) OVER (PARTITION BY sku) AS versions
FROM (SELECT * EXCLUDE (date_text, has_blank, reason), count(*) AS copies
      FROM checked_master WHERE reason IS NULL GROUP BY ALL)
