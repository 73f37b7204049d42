-- Each patient's distinct three-character diagnosis categories.
SELECT DISTINCT patient_id, icd10_code[:3] AS category
FROM clean_diagnoses
WHERE patient_id IS NOT NULL AND regexp_matches(icd10_code, '^[A-Z]\d[\dA-Z]')
