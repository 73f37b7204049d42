WITH results AS (
    SELECT site_name, test_name, coalesce(lower($trim(test_unit)), '') AS reported_unit, unit AS expected_unit,
           count(*) OVER (PARTITION BY site_name, test_name) AS total
    FROM ranged_lab_results
    WHERE unit IS NOT NULL
)
SELECT site_name, test_name, reported_unit, expected_unit, count(*) AS result_count,
       count(*) / max(total) AS share_of_results
FROM results
WHERE reported_unit <> lower($trim(expected_unit))
GROUP BY ALL
