SELECT DISTINCT file_path, dataset, strlen(file_text) AS size_bytes, sha256(file_text) AS sha256 FROM inbound_files
