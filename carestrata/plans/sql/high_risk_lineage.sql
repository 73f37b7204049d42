FROM (
    SELECT patient_id, 'hba1c' AS evidence, 'site_gamma_lab_results' AS dataset, ingest_seq, lab_result_id AS record_id
    FROM diabetic_readings
    UNION ALL SELECT patient_id, 'variant', 'genomics_variants', ingest_seq, variant_id FROM pathogenic_calls
    UNION ALL SELECT patient_id, 'demographics', dataset, ingest_seq, patient_id FROM registration_rows WHERE copy = 1
)
WHERE patient_id IN (SELECT patient_id FROM high_risk_patients)
