WITH peaks AS (
    SELECT patient_id, max(test_value) AS max_hba1c FROM clean_lab_results WHERE test_name = 'hba1c' GROUP BY patient_id
), burdens AS (SELECT patient_id, count(variant_id) AS calls FROM pathogenic_calls GROUP BY patient_id)
SELECT patient_id,
       CASE WHEN calls IS NULL THEN 'hba1c_only' WHEN max_hba1c > 7 THEN 'both' ELSE 'variant_only' END AS evidence,
       max_hba1c, coalesce(calls, 0) AS pathogenic_variant_count,
       (patient_id IN (SELECT patient_id FROM clean_genomics_variants)) IS TRUE AS sequenced
FROM peaks
FULL JOIN burdens USING (patient_id)
WHERE patient_id IS NOT NULL AND (max_hba1c > 7 OR calls IS NOT NULL)
