WITH readings AS (
    FROM clean_lab_results
    WHERE test_name = 'hba1c' AND patient_id IS NOT NULL AND test_value IS NOT NULL AND collection_date IS NOT NULL
), entries AS (
    SELECT patient_id, min(collection_date) AS entered, max(collection_date) AS last_seen FROM readings GROUP BY 1
), follow_ups AS (
    SELECT entered, last_seen,
           (SELECT min(collection_date) FROM readings r WHERE r.patient_id = e.patient_id AND test_value > 7) AS onset,
           CASE WHEN EXISTS (FROM pathogenic_calls v WHERE v.patient_id = e.patient_id) THEN 'carrier'
                WHEN EXISTS (FROM clean_genomics_variants v WHERE v.patient_id = e.patient_id) THEN 'non_carrier'
                ELSE 'unsequenced' END AS variant_group
    FROM entries e
), days AS (
    SELECT variant_group, (coalesce(onset, last_seen) - entered)::INT AS follow_up_day,
           sum(count(*)) OVER (PARTITION BY variant_group ORDER BY follow_up_day DESC)::BIGINT AS at_risk,
           count(onset) AS event_count, count(*) - count(onset) AS censored_count
    FROM follow_ups
    WHERE last_seen > entered AND onset IS DISTINCT FROM entered
    GROUP BY 1, 2
)
SELECT *,
       product(1 - event_count / at_risk) OVER (PARTITION BY variant_group ORDER BY follow_up_day) AS event_free_share
FROM days
