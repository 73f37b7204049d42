WITH fits AS (
    SELECT patient_id, test_name, count(*) AS n_visits, arg_min(test_value, visit_no) AS earliest,
           arg_max(test_value, visit_no) AS latest, regr_slope(test_value, visit_no) AS gradient,
           count(*) * sum(visit_no * $whole(test_value)) > sum(visit_no) * sum($whole(test_value)) AS rising
    FROM lab_visit_sequence
    WHERE test_name IN ('hba1c', 'creatinine')
    GROUP BY ALL
)
SELECT patient_id, test_name, n_visits, $round4(earliest) AS first_value, $round4(latest) AS last_value,
       $round6(gradient) AS slope, CASE WHEN rising THEN 'worsening' ELSE 'improving' END AS trend
FROM fits
WHERE n_visits >= 2
