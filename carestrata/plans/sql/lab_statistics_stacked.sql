SELECT 'statistics' AS row_kind, * REPLACE (
           CASE WHEN NOT EXISTS (FROM lab_patient_trends) THEN 0 END AS patients_worsening,
           CASE WHEN NOT EXISTS (FROM lab_patient_trends) THEN 0 END AS patients_improving)
FROM lab_statistics
UNION ALL BY NAME
SELECT 'trend' AS row_kind, test_name, patients_worsening, patients_improving
FROM lab_statistics
WHERE patients_worsening + patients_improving > 0
