-- Every row of the CSV patient feed, tidied but not yet typed.
SELECT ingest_seq, $cell(patient_id) AS patient_id, $cell(first_name) AS first_name, $cell(last_name) AS last_name,
       $cell(date_of_birth) AS date_of_birth, $cell(sex) AS sex, $cell(blood_group) AS blood_group,
       $cell(admission_dt) AS admission_dt, $cell(discharge_dt) AS discharge_dt,
       $cell(contact_phone) AS contact_phone, $cell(contact_email) AS contact_email, $cell(site) AS site,
       'ALPHA' AS site_id, received_at
FROM site_alpha_patients
