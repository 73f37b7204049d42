-- Rows and distinct patients of the seven analytic tables.
SELECT 'patient_summary' AS table_name, count(*) AS row_count, NULL::BIGINT AS patient_count FROM patient_summary
UNION ALL SELECT 'lab_statistics', count(*), NULL FROM lab_statistics
UNION ALL SELECT 'diagnosis_frequency', count(*), NULL FROM diagnosis_frequency
UNION ALL SELECT 'variant_hotspots', count(*), NULL FROM variant_hotspots
UNION ALL SELECT 'high_risk_patients', count(*), count(DISTINCT patient_id) FROM high_risk_patients
UNION ALL SELECT 'anomaly_flags', count(*), count(DISTINCT patient_id) FROM anomaly_flags
UNION ALL SELECT 'classified_notes', count(*), count(DISTINCT patient_id) FROM classified_notes
