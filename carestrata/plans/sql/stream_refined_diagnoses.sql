SELECT *, NOT EXISTS (FROM unify_patients p WHERE p.patient_id = d.patient_id) AS orphan_record FROM clean_diagnoses d
