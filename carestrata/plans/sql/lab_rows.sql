-- Every row of the lab feed with cleaned values. Copy 1 is the row that is kept.
SELECT ingest_seq, lab_result_id, patient_ref AS patient_id, nullif(lower($trim(test_name)), '') AS test_name,
       CASE WHEN test_value > 0 AND NOT isnan(test_value) THEN test_value END AS test_value, test_unit,
       $date(collection_date) AS collection_date, ordering_physician, site_name, received_at,
       sent.test_value <= 0 AS impossible,
       row_number() OVER (PARTITION BY lab_result_id ORDER BY ingest_seq) AS copy
FROM site_gamma_lab_results sent
