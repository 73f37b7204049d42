WITH RECURSIVE holders AS (
    SELECT DISTINCT patient_id, unnest([
               'phone ' || nullif(regexp_replace(contact_phone, '[^0-9]', '', 'g'), ''),
               'email ' || nullif(lower(contact_email), ''),
               'name ' || nullif(lower(first_name), '') || chr(1) || nullif(lower(last_name), '') || date_of_birth
           ]) AS identifier
    FROM unify_patients
    WHERE patient_id IS NOT NULL
), personal AS (
    FROM holders QUALIFY count(*) OVER (PARTITION BY identifier) <= 20
), links AS (
    SELECT a.patient_id AS here, b.patient_id AS there FROM personal a JOIN personal b USING (identifier)
), reachable(patient_id, other) AS (
    SELECT patient_id, patient_id FROM holders
    UNION
    SELECT patient_id, there FROM reachable JOIN links ON here = other
)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY patient_id
