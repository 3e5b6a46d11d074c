-- uses: checked_sheet
SELECT sku, reason FROM checked_sheet WHERE reason IS NOT NULL
