WITH active AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS ends FROM drug_orders WHERE lower(status) IN ('active', 'ongoing')
)
SELECT a.ingest_seq, a.medication_id, patient_id, drug, count(*) AS overlap_count
FROM active a
JOIN active b USING (patient_id, drug)
WHERE a.ingest_seq <> b.ingest_seq AND a.start_date < b.ends AND b.start_date < a.ends
GROUP BY ALL
