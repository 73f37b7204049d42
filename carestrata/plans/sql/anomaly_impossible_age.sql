SELECT site_id, patient_id, 'A1_impossible_age' AS anomaly_type,
       printf('DOB=%s 00:00:00, computed_age=%.1f', date_of_birth::VARCHAR, age) AS detail, 'high' AS severity
FROM (SELECT *, (DATE '2026-04-25' - date_of_birth) / 365.25 AS age FROM unify_patients)
WHERE age < 0 OR age > 130
