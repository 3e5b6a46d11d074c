-- uses: all_versions
SELECT source_table, sku, key_date, versions, sum(copies)::BIGINT AS raw_rows
FROM all_versions WHERE versions > 1 GROUP BY ALL
