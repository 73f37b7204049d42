SELECT * REPLACE (CASE WHEN end_date < start_date THEN NULL ELSE end_date END AS end_date)
FROM (
    SELECT * EXCLUDE (received_at, copy) REPLACE ($date(start_date) AS start_date, $date(end_date) AS end_date)
    FROM medication_rows
    WHERE copy = 1
)
