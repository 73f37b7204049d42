WITH held AS (SELECT *, count(*) OVER (PARTITION BY category) AS patients FROM patient_categories)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS patients_both, a.patients AS patients_a,
       b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM held) / (a.patients * b.patients) AS lift
FROM held a
JOIN held b ON a.patient_id = b.patient_id AND a.category < b.category
GROUP BY a.category, b.category, a.patients, b.patients
HAVING count(*) >= 5
