SELECT ingest_seq AS earlier_seq, lead(ingest_seq) OVER course AS later_seq, patient_id,
       'A4_conflicting_medication_orders' AS anomaly_type,
       printf('%s: records %s and %s overlap', medication_name, coalesce(medication_id, 'None'),
              coalesce(lead(medication_id) OVER course, 'None')) AS detail,
       'high' AS severity
FROM clean_medications
WHERE lower(status) IN ('active', 'ongoing')
  AND patient_id IS NOT NULL AND medication_name IS NOT NULL AND start_date IS NOT NULL
WINDOW course AS (PARTITION BY patient_id, medication_name ORDER BY start_date, ingest_seq)
QUALIFY lead(start_date) OVER course < end_date
