SELECT ingest_seq, patient_id, test_name, test_value, normal_low, normal_high,
       CASE WHEN test_value IS NULL THEN 'no_value'
            WHEN critical AND test_value < critical_low THEN 'critical_low'
            WHEN critical THEN 'critical_high'
            WHEN out_of_range AND test_value < normal_low THEN 'low'
            WHEN out_of_range THEN 'high'
            WHEN normal_low + normal_high IS NOT NULL THEN 'normal'
            ELSE 'no_range' END AS range_flag
FROM ranged_lab_results
