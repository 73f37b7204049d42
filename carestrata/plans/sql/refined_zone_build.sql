SELECT table_name, count(ingest_seq) AS row_count, count(*) FILTER (orphan_record) AS orphan_count,
       count(DISTINCT patient_id) AS patient_count, min(event_date) AS first_date, max(event_date) AS last_date
FROM (SELECT unnest(['lab_results', 'diagnoses', 'medications', 'clinical_notes', 'genomics_reliable']) AS table_name)
LEFT JOIN flag_orphan_records USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'patients', count(*), 0, count(DISTINCT patient_id), min(admission_dt), max(admission_dt) FROM unify_patients
