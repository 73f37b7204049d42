-- Every row of the diagnosis feed, tidied but not yet typed. Copy 1 is the row that is kept.
SELECT *, row_number() OVER (PARTITION BY diagnosis_id ORDER BY ingest_seq) AS copy
FROM (
    SELECT ingest_seq, $cell(diagnosis_id) AS diagnosis_id, $cell(patient_id) AS patient_id,
           replace(upper($cell(icd10_code)), ' ', '') AS icd10_code, $cell(description) AS description,
           $cell(diagnosis_date) AS diagnosis_date, $cell(diagnosing_physician) AS diagnosing_physician,
           $cell(is_primary) AS is_primary, $cell(notes) AS notes, $cell(severity) AS severity,
           $cell(status) AS status, received_at
    FROM diagnoses_icd10
)
