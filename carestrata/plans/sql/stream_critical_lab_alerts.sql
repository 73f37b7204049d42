SELECT DISTINCT lab_result_id, patient_id, test_name, test_value, collection_date,
       CASE WHEN test_value < critical_low THEN 'low' ELSE 'high' END AS direction,
       CASE WHEN test_value < critical_low THEN critical_low ELSE critical_high END AS critical_bound
FROM lab_rows
JOIN lab_test_ranges USING (test_name)
WHERE critical_low + critical_high IS NOT NULL AND test_value NOT BETWEEN critical_low AND critical_high
