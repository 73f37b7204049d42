-- Every row of the nested patient feed, flattened and tidied but not yet typed.
SELECT ingest_seq, $trim(patient_id) AS patient_id, $trim(patient_name.given) AS first_name,
       $trim(patient_name.family) AS last_name, $trim(birth_date) AS date_of_birth, $trim(gender) AS sex,
       $trim(blood_type) AS blood_group, $trim(encounter.admission_date) AS admission_dt,
       $trim(encounter.discharge_date) AS discharge_dt, $trim(contact.phone) AS contact_phone,
       $trim(contact.email) AS contact_email, $trim(encounter.facility) AS site, 'BETA' AS site_id, received_at
FROM site_beta_patients
