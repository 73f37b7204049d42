SELECT *, lower(medication_name) AS drug
FROM clean_medications
WHERE patient_id IS NOT NULL AND start_date IS NOT NULL AND medication_name <> ''
