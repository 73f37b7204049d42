WITH marked AS (
    SELECT *, coalesce(event_date - lag(event_date) OVER (PARTITION BY patient_id ORDER BY event_date) > 30, true)
                  AS opens
    FROM fact_events
    WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY event_date))::INT AS episode_no FROM marked
)
SELECT patient_id, episode_no, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS event_count,
       count(DISTINCT table_name)::INT AS domain_count
FROM numbered
GROUP BY ALL
