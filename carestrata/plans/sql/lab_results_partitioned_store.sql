SELECT test_name, count(*) AS row_count, count(test_value) AS value_count, sum(test_value) AS value_sum,
       min(collection_date) AS first_date, max(collection_date) AS last_date
FROM clean_lab_results
GROUP BY test_name
