WITH csv_cells AS (
    SELECT 'site_alpha_patients' AS dataset, column_name, cell FROM site_alpha_patients
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, received_at))))
    UNION ALL
    SELECT 'diagnoses_icd10', column_name, cell FROM diagnoses_icd10
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, received_at))))
    UNION ALL
    SELECT 'clinical_notes_metadata', column_name, cell FROM clinical_notes_metadata
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, received_at))))
), flat_beta AS (
    SELECT patient_id, patient_name.given AS first_name, patient_name.family AS last_name, birth_date AS date_of_birth,
           gender AS sex, blood_type AS blood_group, encounter.admission_date AS admission_dt,
           encounter.discharge_date AS discharge_dt, contact.phone AS contact_phone, contact.email AS contact_email,
           encounter.facility AS site
    FROM site_beta_patients
), cells AS (
    SELECT dataset, column_name, $present(cell) AS cell FROM csv_cells
    UNION ALL
    SELECT 'site_beta_patients', * FROM flat_beta UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'medications_log', column_name, cell FROM medications_log
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, received_at))))
    UNION ALL
    SELECT 'site_gamma_lab_results', *
    FROM (SELECT COLUMNS(* EXCLUDE (ingest_seq, received_at))::VARCHAR FROM site_gamma_lab_results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'genomics_variants', *
    FROM (SELECT COLUMNS(* EXCLUDE (ingest_seq, received_at))::VARCHAR FROM genomics_variants)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR (is_number AND cell IN ('nan', '-nan'))) AS null_count,
       CASE WHEN NOT is_number THEN coalesce(sum(length(cell)), 0) END::BIGINT AS total_chars
FROM (SELECT *, column_name IN ('test_value', 'base_position', 'allele_frequency') AS is_number FROM cells)
GROUP BY dataset, column_name, is_number
