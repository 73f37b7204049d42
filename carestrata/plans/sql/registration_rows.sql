-- Every row of both patient feeds with cleaned values. Copy 1 is the row that is kept.
WITH typed AS (
    SELECT * REPLACE ($date(date_of_birth) AS date_of_birth, $date(admission_dt) AS admission_dt,
                      $date(discharge_dt) AS discharge_dt)
    FROM (FROM alpha_registrations UNION ALL FROM beta_registrations)
)
SELECT * REPLACE (
           CASE WHEN discharge_dt < admission_dt THEN NULL ELSE discharge_dt END AS discharge_dt,
           CASE WHEN lower(sex) IN ('m', 'male') THEN 'M' WHEN lower(sex) IN ('f', 'female') THEN 'F'
                ELSE 'Unknown' END AS sex),
       typed.discharge_dt < admission_dt AS inverted, typed.sex IS NULL AS sex_missing,
       'site_' || lower(site_id) || '_patients' AS dataset,
       row_number() OVER (PARTITION BY site_id, patient_id ORDER BY ingest_seq) AS copy
FROM typed
