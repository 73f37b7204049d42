WITH votes AS (
    SELECT cluster_id, admission_dt, unnest(['first', 'last', 'born', 'sex', 'blood']) AS field,
           unnest([first_name, last_name, nullif(date_of_birth::VARCHAR, '1900-01-01'), nullif(sex, 'Unknown'),
                   blood_group]) AS value
    FROM unify_patients JOIN patient_identity_clusters USING (patient_id)
), winners AS (
    SELECT cluster_id, field, value FROM votes WHERE value <> '' GROUP BY cluster_id, field, value
    QUALIFY 1 = row_number() OVER (PARTITION BY cluster_id, field
                                   ORDER BY count(*) DESC, max(admission_dt) DESC NULLS LAST, value)
), chosen AS (
    SELECT cluster_id, map(list(field), list(value)) AS fields FROM winners GROUP BY ALL
), persons AS (
    SELECT cluster_id, count(*) AS id_count, coalesce(sum(records), 0)::BIGINT AS record_count,
           bool_or(patient_id IN (SELECT patient_id FROM diabetic_readings)) IS TRUE
               AND bool_or(patient_id IN (SELECT patient_id FROM pathogenic_calls)) IS TRUE AS high_risk,
           bool_or(patient_id IN (SELECT patient_id FROM high_risk_patients)) AS in_cohort
    FROM patient_identity_clusters
    LEFT JOIN (SELECT patient_id, count(*) AS records FROM fact_events GROUP BY ALL) USING (patient_id)
    GROUP BY cluster_id
)
SELECT cluster_id AS person_id, id_count, fields['first'] AS first_name, fields['last'] AS last_name,
       fields['born']::DATE AS date_of_birth, fields['sex'] AS sex, fields['blood'] AS blood_group, record_count,
       high_risk, high_risk AND NOT in_cohort AS newly_high_risk
FROM persons LEFT JOIN chosen USING (cluster_id)
