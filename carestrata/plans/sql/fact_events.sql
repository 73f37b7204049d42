-- The five cleaned fact tables in one shape.
SELECT 'lab_results' AS table_name, ingest_seq, lab_result_id AS record_id, patient_id,
       collection_date AS event_date, received_at
FROM lab_rows WHERE copy = 1
UNION ALL
SELECT 'diagnoses', ingest_seq, diagnosis_id, patient_id, $date(diagnosis_date), received_at
FROM diagnosis_rows WHERE copy = 1
UNION ALL
SELECT 'medications', ingest_seq, medication_id, patient_id, $date(start_date), received_at
FROM medication_rows WHERE copy = 1
UNION ALL
SELECT 'clinical_notes', ingest_seq, note_id, patient_id, $date(note_date), received_at
FROM note_rows WHERE copy = 1
UNION ALL
SELECT 'genomics_reliable', ingest_seq, variant_id, patient_id, sample_date, received_at
FROM variant_rows WHERE copy = 1 AND reliable
