WITH dates AS (
    SELECT 'site_' || lower(site_id) || '_patients' AS dataset,
           unnest(['date_of_birth', 'admission_dt', 'discharge_dt']) AS column_name,
           unnest([date_of_birth, admission_dt, discharge_dt]) AS text
    FROM (FROM alpha_registrations UNION ALL FROM beta_registrations)
    UNION ALL SELECT 'site_gamma_lab_results', 'collection_date', collection_date FROM site_gamma_lab_results
    UNION ALL SELECT 'diagnoses_icd10', 'diagnosis_date', diagnosis_date FROM diagnosis_rows
    UNION ALL SELECT 'medications_log', 'start_date', start_date FROM medication_rows
    UNION ALL SELECT 'medications_log', 'end_date', end_date FROM medication_rows
    UNION ALL SELECT 'clinical_notes_metadata', 'note_date', note_date FROM note_rows
    UNION ALL SELECT 'genomics_variants', 'sample_date', sample_date FROM genomics_variants
), judged AS (
    SELECT *, CASE WHEN coalesce(text, '') = '' THEN 'missing'
                   WHEN $date(text) IS NULL THEN 'unparsed'
                   WHEN regexp_matches(text, '^\d{4}') THEN 'Y-M-D'
                   WHEN contains(text, '-') THEN 'D-M-Y'
                   WHEN try_strptime(text, '%m/%d/%Y') IS NOT NULL THEN 'M/D/Y'
                   ELSE 'D/M/Y' END AS outcome
    FROM dates
)
SELECT dataset, column_name, outcome, count(*) AS value_count,
       count(*) FILTER (outcome = 'M/D/Y' AND try_strptime(text, '%d/%m/%Y') <> try_strptime(text, '%m/%d/%Y'))
           AS ambiguous_count
FROM judged
GROUP BY ALL
