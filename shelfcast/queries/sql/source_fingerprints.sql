SELECT file_id, delivery_id, file_name, strlen(csv_text) AS size_bytes, sha256(csv_text) AS sha256 FROM extract_files
