-- The decision for every usable row of the stock sheet, at every service level.
-- uses: checked_sheet
WITH inputs AS MATERIALIZED (SELECT * FROM checked_sheet WHERE reason IS NULL)
-- include: policy_rules
