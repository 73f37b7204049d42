SELECT site_id, p.patient_id, site, (discharge_dt - admission_dt)::INT AS stay_days, count(ingest_seq) AS lab_count,
       count(*) FILTER (critical) AS critical_count,
       (min(collection_date - admission_dt) FILTER (critical))::INT AS days_to_first_critical
FROM unify_patients p
LEFT JOIN ranged_lab_results l
       ON l.patient_id = p.patient_id AND collection_date BETWEEN admission_dt AND discharge_dt
WHERE p.patient_id IS NOT NULL AND admission_dt IS NOT NULL AND discharge_dt IS NOT NULL
GROUP BY ALL
