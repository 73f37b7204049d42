-- The values of the four most recorded tests.
SELECT test_name, test_value FROM clean_lab_results JOIN top_lab_tests USING (test_name) WHERE test_value IS NOT NULL
