SELECT patient_id, 'A2_age_diagnosis_mismatch' AS anomaly_type,
       printf('Type 2 diabetes (E11) diagnosed in patient aged %.1f years',
              (DATE '2026-04-25' - arg_min(date_of_birth, site_id)) / 365.25) AS detail,
       'medium' AS severity
FROM unify_patients
WHERE age_years < 10 AND patient_id IN (SELECT patient_id FROM clean_diagnoses WHERE icd10_code LIKE 'E11%')
GROUP BY patient_id
