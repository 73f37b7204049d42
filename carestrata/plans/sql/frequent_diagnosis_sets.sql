WITH RECURSIVE held AS (
    SELECT *, (SELECT count(DISTINCT patient_id) FROM patient_categories) AS population FROM patient_categories
), holders(categories, set_size, patient_id) AS (
    SELECT DISTINCT '', 0, patient_id FROM held
    UNION ALL
    SELECT ltrim(categories || ',' || category, ','), set_size + 1, patient_id
    FROM holders
    JOIN held USING (patient_id)
    WHERE category > right(categories, 3)
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(5, 0.005 * population)
)
SELECT categories, set_size, count(*) AS patient_count, count(*) / (SELECT max(population) FROM held) AS support
FROM holders
WHERE set_size > 0
GROUP BY categories, set_size
