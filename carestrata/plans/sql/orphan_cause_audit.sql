WITH registered AS (SELECT lower(patient_id) AS id FROM unify_patients WHERE patient_id <> ''),
orphans AS (SELECT *, lower($trim(patient_id)) AS id FROM flag_orphan_records WHERE orphan_record)
SELECT table_name,
       CASE WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN id IN (SELECT id FROM registered) THEN 'case_or_padding'
            WHEN split_part(id, '-', 1) IN (SELECT split_part(id, '-', 1) FROM registered) THEN 'unregistered_patient'
            ELSE 'unregistered_site' END AS cause,
       count(*) AS record_count, count(DISTINCT patient_id) AS id_count
FROM orphans
GROUP BY table_name, cause
