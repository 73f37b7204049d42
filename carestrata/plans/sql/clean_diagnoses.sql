SELECT * EXCLUDE (received_at, copy) REPLACE (
           CASE WHEN length(icd10_code) > 3 AND NOT contains(icd10_code, '.')
                THEN icd10_code[:3] || '.' || icd10_code[4:] ELSE icd10_code END AS icd10_code,
           $date(diagnosis_date) AS diagnosis_date)
FROM diagnosis_rows
WHERE copy = 1
