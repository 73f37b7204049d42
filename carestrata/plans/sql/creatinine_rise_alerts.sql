WITH readings AS (
    SELECT ingest_seq, patient_id, collection_date, test_value,
           min(test_value) OVER (PARTITION BY patient_id ORDER BY collection_date
                                 RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline_value
    FROM lab_visit_sequence
    WHERE test_name = 'creatinine'
)
SELECT *, test_value / baseline_value AS rise_ratio
FROM readings
WHERE 2 * $whole(test_value) >= 3 * $whole(baseline_value)
