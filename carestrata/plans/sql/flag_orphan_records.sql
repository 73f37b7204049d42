SELECT * EXCLUDE (received_at),
       NOT EXISTS (FROM unify_patients p WHERE p.patient_id = f.patient_id) AS orphan_record
FROM fact_events f
