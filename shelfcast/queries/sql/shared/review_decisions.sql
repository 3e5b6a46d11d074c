-- The seasonal-naive decisions on the review date, at every service level.
-- uses: naive_decisions, review
SELECT * FROM naive_decisions WHERE snapshot_date = (FROM review)
