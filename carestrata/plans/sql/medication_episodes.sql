WITH orders AS (SELECT *, coalesce(end_date, start_date) AS last_day FROM drug_orders),
openings AS (
    SELECT DISTINCT patient_id, drug, start_date AS episode_start
    FROM orders o
    WHERE NOT EXISTS (FROM orders earlier
                      WHERE earlier.patient_id = o.patient_id AND earlier.drug = o.drug
                        AND o.start_date - 1 BETWEEN earlier.start_date AND earlier.last_day)
)
SELECT o.patient_id, o.drug, episode_start, max(last_day) AS episode_end,
       (max(last_day) - episode_start + 1)::INT AS covered_days, count(*) AS order_count,
       (episode_start - lag(max(last_day)) OVER (PARTITION BY o.patient_id, o.drug ORDER BY episode_start) - 1)::INT
           AS gap_days
FROM orders o
ASOF JOIN openings e ON e.patient_id = o.patient_id AND e.drug = o.drug AND o.start_date >= episode_start
GROUP BY o.patient_id, o.drug, episode_start
