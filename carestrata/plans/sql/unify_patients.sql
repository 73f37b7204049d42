SELECT * EXCLUDE (ingest_seq), round((DATE '2026-04-25' - date_of_birth) / 365.25, 1) AS age_years,
       date_of_birth IS NULL AS dob_missing
FROM (FROM clean_alpha_patients UNION ALL FROM clean_beta_patients)
