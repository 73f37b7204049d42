SELECT patient_id, count(*) AS high_readings, max(test_value) AS max_hba1c, min(collection_date) AS first_high_date,
       max(collection_date) AS last_high_date,
       (patient_id IN (SELECT patient_id FROM unify_patients)) IS NOT TRUE AS demographics_missing
FROM diabetic_readings
ANTI JOIN (FROM clean_diagnoses WHERE icd10_code LIKE 'E11%') USING (patient_id)
GROUP BY patient_id
