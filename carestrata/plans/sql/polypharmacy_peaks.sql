WITH edges AS (
    SELECT DISTINCT patient_id, unnest([episode_start, episode_end + 1]) AS day FROM medication_episodes
), stretches AS (
    SELECT patient_id, day, lead(day) OVER (PARTITION BY patient_id ORDER BY day) - day AS days,
           (SELECT count(*) FROM medication_episodes e
            WHERE e.patient_id = edges.patient_id AND day BETWEEN episode_start AND episode_end) AS drugs
    FROM edges
)
SELECT patient_id,
       (SELECT count(DISTINCT drug)::INT FROM drug_orders o WHERE o.patient_id = s.patient_id) AS drug_count,
       max(drugs)::INT AS peak_drugs, first(day ORDER BY drugs DESC, day) AS peak_date,
       coalesce(sum(days) FILTER (drugs >= 2), 0)::BIGINT AS multi_drug_days
FROM stretches s
GROUP BY patient_id
