SELECT ingest_seq, patient_id, test_name, collection_date, test_value, row_number() OVER visits - 1 AS visit_no,
       first_value(test_value) OVER visits AS baseline_value, lag(test_value) OVER visits AS previous_value,
       (collection_date - lag(collection_date) OVER visits)::INT AS days_since_previous
FROM clean_lab_results
WHERE patient_id IS NOT NULL AND test_name IS NOT NULL AND test_value IS NOT NULL AND collection_date IS NOT NULL
WINDOW visits AS (PARTITION BY patient_id, test_name ORDER BY collection_date, ingest_seq)
