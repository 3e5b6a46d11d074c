-- uses: snapshot_versions
SELECT * EXCLUDE (copies, versions) FROM snapshot_versions WHERE versions = 1
