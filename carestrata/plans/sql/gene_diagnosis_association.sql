WITH population AS (SELECT DISTINCT patient_id FROM clean_genomics_variants WHERE patient_id IS NOT NULL),
carriers AS (
    SELECT *, count(*) OVER (PARTITION BY gene) AS carrying
    FROM (SELECT DISTINCT patient_id, $trim(gene) AS gene FROM pathogenic_calls)
    WHERE patient_id IS NOT NULL AND gene <> ''
), affected AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS suffering
    FROM patient_categories JOIN population USING (patient_id)
), cells AS (
    SELECT gene, category, count(*) AS carriers_with, carrying - count(*) AS carriers_without,
           suffering - count(*) AS others_with,
           (SELECT count(*) FROM population) - carrying - suffering + count(*) AS others_without
    FROM carriers JOIN affected USING (patient_id)
    GROUP BY gene, category, carrying, suffering
)
SELECT *, (carriers_with + 0.5) * (others_without + 0.5) / ((carriers_without + 0.5) * (others_with + 0.5))
              AS odds_ratio
FROM cells
