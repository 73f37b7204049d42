SELECT drug, test_name, count(*) AS result_count, count(*) FILTER (critical) AS critical_count,
       count(DISTINCT patient_id) FILTER (critical) AS critical_patients, avg(critical::INT) AS critical_rate
FROM ranged_lab_results
JOIN medication_episodes USING (patient_id)
WHERE test_value + critical_low + critical_high IS NOT NULL AND collection_date BETWEEN episode_start AND episode_end
GROUP BY ALL
