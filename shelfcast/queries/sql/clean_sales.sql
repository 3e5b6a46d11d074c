-- uses: sales_versions
SELECT * EXCLUDE (copies, versions) FROM sales_versions WHERE versions = 1
