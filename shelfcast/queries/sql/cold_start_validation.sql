-- uses: panel, clean_master, sales_end
WITH skus AS (
    SELECT sku, category, min(sale_date) AS first_day FROM panel LEFT JOIN clean_master USING (sku) GROUP BY ALL),
replays AS (
    SELECT sku, history_days, first_day + history_days AS origin, category
    FROM (SELECT *, unnest(range(0, 50, 7))::INT AS history_days FROM skus)
    WHERE first_day > (SELECT min(sale_date) FROM panel) AND origin <= (FROM sales_end) - 55),
recent AS (
    SELECT origin, sku, category, avg(units_sold) AS recent_mean
    FROM (SELECT DISTINCT origin FROM replays)
    JOIN panel ON sale_date BETWEEN origin - 28 AND origin - 1 JOIN skus USING (sku) GROUP BY ALL),
peers AS (
    SELECT own.*, count(peer.sku) AS peer_count, 56 * avg(peer.recent_mean) AS peer_units
    FROM replays own LEFT JOIN recent peer
        ON peer.origin = own.origin AND peer.category = own.category AND peer.sku != own.sku
    GROUP BY ALL)
SELECT peers.*, 56 * recent_mean AS own_units, sum(units_sold) AS actual_units
FROM peers LEFT JOIN recent USING (origin, sku) JOIN panel USING (sku)
WHERE sale_date BETWEEN origin AND origin + 55 GROUP BY ALL
