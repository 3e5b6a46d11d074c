-- uses: clean_sales, clean_master, clean_calendar, clean_inventory
SELECT s.*, m.* EXCLUDE (sku), c.* EXCLUDE (cal_date), i.* EXCLUDE (sku)
FROM clean_sales s
LEFT JOIN clean_master m ON m.sku = s.sku
LEFT JOIN clean_calendar c ON c.cal_date = s.sale_date
ASOF LEFT JOIN clean_inventory i ON i.sku = s.sku AND s.sale_date >= i.snapshot_date
