SELECT patient_id, bool_or(table_name = 'patients') AS has_demographics,
       count(*) FILTER (table_name = 'lab_results') AS lab_count,
       count(*) FILTER (table_name = 'diagnoses') AS diagnosis_count,
       count(*) FILTER (table_name = 'medications') AS medication_count,
       count(*) FILTER (table_name = 'clinical_notes') AS note_count,
       count(*) FILTER (table_name = 'genomics_reliable') AS variant_count,
       min(event_date) AS first_event, max(event_date) AS last_event
FROM (FROM fact_events UNION ALL BY NAME SELECT patient_id, 'patients' AS table_name FROM unify_patients)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
