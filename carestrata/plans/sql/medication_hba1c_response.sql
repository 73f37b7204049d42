WITH starts AS (SELECT patient_id, drug, min(start_date) AS started FROM drug_orders GROUP BY ALL),
responses AS (
    SELECT patient_id, drug,
           arg_max(test_value, visit_no) FILTER (collection_date - started BETWEEN -180 AND 0) AS baseline,
           arg_max(test_value, visit_no) FILTER (collection_date - started BETWEEN 30 AND 365) AS follow_up
    FROM starts
    JOIN lab_visit_sequence USING (patient_id)
    WHERE test_name = 'hba1c'
    GROUP BY ALL
)
SELECT drug, count(*) AS patient_count, avg(baseline) AS mean_baseline, avg(follow_up) AS mean_follow_up,
       count(*) FILTER (follow_up < baseline) AS improved_count
FROM responses
WHERE baseline IS NOT NULL AND follow_up IS NOT NULL
GROUP BY drug
