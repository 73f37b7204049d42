WITH cells AS (
    SELECT 'site_gamma_lab_results' AS dataset, unnest(['patient_ref', 'test_name']) AS column_name,
           unnest([patient_ref, test_name]) AS value
    FROM site_gamma_lab_results
    UNION ALL
    SELECT 'diagnoses_icd10', unnest(['patient_id', 'icd10_code']), unnest([patient_id, icd10_code])
    FROM diagnoses_icd10
    UNION ALL
    SELECT 'medications_log', unnest(['patient_id', 'medication_name']), unnest([patient_id, medication_name])
    FROM medications_log
    UNION ALL
    SELECT 'genomics_variants', unnest(['patient_ref', 'gene']), unnest([patient_ref, gene]) FROM genomics_variants
)
SELECT dataset, column_name, value, (sum(count(*)) OVER (PARTITION BY dataset, column_name))::BIGINT AS column_total,
       count(*) AS approx_count
FROM cells
WHERE value IS NOT NULL
GROUP BY dataset, column_name, value
QUALIFY approx_count * 500 >= column_total
