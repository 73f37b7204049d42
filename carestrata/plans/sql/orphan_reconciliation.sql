WITH arrivals AS (
    SELECT patient_id, min(received_at)::DATE AS resolved_on FROM registration_rows WHERE copy = 1 GROUP BY patient_id
)
SELECT table_name, ingest_seq, f.patient_id, resolved_on IS NULL AS orphan_record, resolved_on,
       (resolved_on - received_at::DATE)::INT AS days_waited
FROM fact_events f
LEFT JOIN arrivals USING (patient_id)
WHERE received_at < DATE '2025-01-01' AND (resolved_on IS NULL OR resolved_on >= DATE '2025-01-01')
