FROM clean_lab_results WHERE test_name = 'hba1c' AND test_value > 7.0 AND patient_id IS NOT NULL
