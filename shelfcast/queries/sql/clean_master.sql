-- uses: master_versions
SELECT * EXCLUDE (copies, versions) FROM master_versions WHERE versions = 1
