-- uses: calendar_versions
SELECT * EXCLUDE (copies, versions) FROM calendar_versions WHERE versions = 1
