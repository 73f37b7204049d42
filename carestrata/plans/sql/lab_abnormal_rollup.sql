SELECT (3 - grouping(test_name) - grouping(site_name) - grouping(collection_month))::INT AS level, test_name,
       site_name, collection_month, count(*) AS result_count, count(DISTINCT patient_id) AS patient_count,
       count(*) FILTER (critical OR out_of_range) AS abnormal_count, count(*) FILTER (critical) AS critical_count,
       avg((critical OR out_of_range)::INT) AS abnormal_rate
FROM (SELECT *, date_trunc('month', collection_date)::DATE AS collection_month FROM ranged_lab_results)
WHERE test_name IS NOT NULL AND test_value IS NOT NULL
GROUP BY ROLLUP (test_name, site_name, collection_month)
HAVING count(*) > 0
