-- Cleaned lab results with their test's ranges. A range counts only with both of its bounds.
SELECT *, (normal_low + normal_high IS NOT NULL AND test_value NOT BETWEEN normal_low AND normal_high)
              IS TRUE AS out_of_range,
       (critical_low + critical_high IS NOT NULL AND test_value NOT BETWEEN critical_low AND critical_high)
              IS TRUE AS critical
FROM clean_lab_results
LEFT JOIN lab_test_ranges USING (test_name)
