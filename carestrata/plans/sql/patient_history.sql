WITH sent AS (
    SELECT *, to_json([first_name, last_name, date_of_birth::VARCHAR, sex, blood_group, admission_dt::VARCHAR,
                       discharge_dt::VARCHAR, contact_phone, contact_email, site])::VARCHAR AS attributes
    FROM registration_rows
    WHERE patient_id IS NOT NULL
), changes AS (
    FROM sent
    QUALIFY attributes IS DISTINCT FROM (lag(attributes) OVER (PARTITION BY site_id, patient_id ORDER BY ingest_seq))
)
SELECT patient_id, first_name, last_name, date_of_birth, sex, blood_group, admission_dt, discharge_dt, contact_phone,
       contact_email, site, site_id, (row_number() OVER versions)::INT AS version_no, received_at AS valid_from,
       lead(received_at) OVER versions AS valid_to, lead(received_at) OVER versions IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY site_id, patient_id ORDER BY ingest_seq)
