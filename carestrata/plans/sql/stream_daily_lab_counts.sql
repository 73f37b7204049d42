SELECT site_name, collection_date, count(*) AS row_count, count(*) - count(test_value) AS unusable_count,
       count(*) FILTER (received_at::DATE - collection_date > 7) AS late_count,
       max(received_at::DATE - collection_date)::INT AS max_delay_days
FROM lab_rows
GROUP BY ALL
