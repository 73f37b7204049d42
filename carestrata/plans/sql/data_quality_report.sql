WITH counters AS (
    SELECT dataset, copy, (copy = 1)::INT AS rows_out, sex_missing::INT AS nulls_handled,
           (inverted IS TRUE)::INT AS discharge_before_admission_nulled
    FROM registration_rows
    UNION ALL BY NAME
    SELECT 'site_gamma_lab_results' AS dataset, copy, 1 AS rows_out, (test_value IS NULL)::INT AS nulls_handled,
           (impossible IS TRUE)::INT AS negative_test_values_nulled
    FROM lab_rows
    UNION ALL BY NAME
    SELECT 'diagnoses_icd10' AS dataset, copy, 1 AS rows_out,
           (patient_id IS NULL)::INT + (icd10_code IS NULL)::INT AS nulls_handled
    FROM diagnosis_rows
    UNION ALL BY NAME
    SELECT 'medications_log' AS dataset, copy, 1 AS rows_out,
           (patient_id IS NULL OR medication_name IS NULL)::INT AS nulls_handled,
           (($date(end_date) < $date(start_date)) IS TRUE)::INT AS end_before_start_nulled
    FROM medication_rows
    UNION ALL BY NAME
    SELECT 'clinical_notes_metadata' AS dataset, copy, 1 AS rows_out,
           (patient_id IS NULL OR note_category IS NULL)::INT AS nulls_handled
    FROM note_rows
    UNION ALL BY NAME
    SELECT 'genomics_variants' AS dataset, copy, reliable::INT AS rows_out,
           (read_depth IS NULL)::INT + (allele_frequency IS NULL)::INT AS nulls_handled,
           ((read_depth < 20) IS TRUE)::INT AS low_read_depth_filtered,
           ((allele_frequency <= 0 OR allele_frequency > 1) IS TRUE)::INT AS invalid_allele_frequency_filtered,
           missing_significance::INT AS missing_clinical_significance_filtered,
           (NOT reliable)::INT AS unreliable_calls_filtered, reliable::INT AS reliable_calls_retained
    FROM variant_rows
)
SELECT dataset, metric, sum(amount)::BIGINT AS value
FROM (UNPIVOT counters ON COLUMNS(* EXCLUDE (dataset, copy)) INTO NAME metric VALUE amount)
WHERE copy = 1
GROUP BY ALL
UNION ALL SELECT dataset, 'rows_in', count(*) FROM counters GROUP BY ALL
UNION ALL SELECT dataset, 'duplicates_removed', count(*) FILTER (copy > 1) FROM counters GROUP BY ALL
