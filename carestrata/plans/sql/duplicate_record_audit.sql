WITH sent AS (
    SELECT 'site_alpha_patients' AS dataset, ingest_seq, $cell(patient_id) AS record_id, to_json(t) AS cells
    FROM site_alpha_patients t
    UNION ALL SELECT 'site_beta_patients', ingest_seq, $trim(patient_id), to_json(t) FROM site_beta_patients t
    UNION ALL SELECT 'site_gamma_lab_results', ingest_seq, lab_result_id, to_json(t) FROM site_gamma_lab_results t
    UNION ALL SELECT 'diagnoses_icd10', ingest_seq, $cell(diagnosis_id), to_json(t) FROM diagnoses_icd10 t
    UNION ALL SELECT 'medications_log', ingest_seq, $trim(medication_id), to_json(t) FROM medications_log t
    UNION ALL SELECT 'clinical_notes_metadata', ingest_seq, $cell(note_id), to_json(t) FROM clinical_notes_metadata t
    UNION ALL SELECT 'genomics_variants', ingest_seq, variant_id, to_json(t) FROM genomics_variants t
), paired AS (
    SELECT *, first_value(ingest_seq) OVER copies AS kept_seq, first_value(cells) OVER copies AS kept_cells
    FROM sent
    WINDOW copies AS (PARTITION BY dataset, record_id ORDER BY ingest_seq)
)
-- The first two keys are ingest_seq and the id, and the last is received_at.
SELECT dataset, ingest_seq, record_id, kept_seq,
       coalesce(array_to_string(list_sort(
           [name FOR name IN json_keys(cells)[3:-2] IF (cells ->> name) IS DISTINCT FROM (kept_cells ->> name)]
       ), ','), '') AS changed_columns
FROM paired
WHERE ingest_seq > kept_seq
