WITH entries AS (
    SELECT patient_id, min(diagnosis_date) AS entered FROM clean_diagnoses WHERE icd10_code LIKE 'E11%' GROUP BY ALL
), steps AS (
    SELECT patient_id, started - entered AS days, string_agg(drug, ' + ' ORDER BY drug) AS step
    FROM (SELECT patient_id, drug, min(episode_start) AS started FROM medication_episodes GROUP BY ALL)
    JOIN entries USING (patient_id)
    WHERE started >= entered
    GROUP BY ALL
), beginnings AS (
    SELECT s.days, string_agg(other.step, ' > ' ORDER BY other.days) FILTER (other.days <= s.days) AS pathway,
           (count(*) FILTER (other.days <= s.days))::INT AS step_count, max(other.days) = s.days AS is_last
    FROM steps s JOIN steps other USING (patient_id)
    GROUP BY patient_id, s.days
)
SELECT pathway, step_count, count(*) AS patient_count, count(*) FILTER (is_last) AS ended_count,
       quantile_cont(days, 0.5) AS median_days
FROM beginnings
GROUP BY ALL
