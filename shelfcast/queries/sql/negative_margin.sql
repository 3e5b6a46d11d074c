-- uses: clean_master
SELECT sku, category, cost_price, selling_price, cost_price - selling_price AS loss_per_unit
FROM clean_master WHERE cost_price > selling_price
