SELECT test_name, count(*) AS value_count
FROM clean_lab_results
WHERE test_name IS NOT NULL AND test_value IS NOT NULL
GROUP BY test_name
ORDER BY value_count DESC, test_name
LIMIT 4
