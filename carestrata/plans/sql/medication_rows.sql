-- Every row of the medication feed, tidied but not yet typed. Copy 1 is the row that is kept.
SELECT *, row_number() OVER (PARTITION BY medication_id ORDER BY ingest_seq) AS copy
FROM (
    SELECT ingest_seq, $trim(medication_id) AS medication_id, $trim(patient_id) AS patient_id,
           $trim(medication_name) AS medication_name, $trim(dosage) AS dosage, $trim(route) AS route,
           $trim(frequency) AS frequency, $trim(start_date) AS start_date, $trim(end_date) AS end_date,
           $trim(prescribing_physician) AS prescribing_physician, $trim(status) AS status, received_at
    FROM medications_log
)
