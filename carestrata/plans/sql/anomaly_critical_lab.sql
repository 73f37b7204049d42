SELECT ingest_seq, patient_id, 'A3_critical_lab_value' AS anomaly_type,
       test_name || '=' || test_value || ' (critical range ' || critical_low || '–' || critical_high || ')' AS detail,
       'critical' AS severity
FROM ranged_lab_results
WHERE critical
