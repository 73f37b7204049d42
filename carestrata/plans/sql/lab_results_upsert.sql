SELECT * EXCLUDE (received_at, impossible, copy)
FROM lab_rows
WHERE lab_result_id IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY lab_result_id)
