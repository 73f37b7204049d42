SELECT d.ingest_seq, d.patient_id, diagnosis_date, arg_max(test_value, visit_no) AS hba1c_value,
       max(collection_date) AS hba1c_date, (diagnosis_date - max(collection_date))::INT AS days_before
FROM clean_diagnoses d
LEFT JOIN (FROM lab_visit_sequence WHERE test_name = 'hba1c') l
       ON l.patient_id = d.patient_id AND collection_date <= diagnosis_date
WHERE icd10_code LIKE 'E11%'
GROUP BY d.ingest_seq, d.patient_id, diagnosis_date
