-- The bins of every histogram, by chart and series.
WITH points AS (
    SELECT 'age' AS chart, '' AS series, age_years AS x, 20 AS bins FROM unify_patients WHERE age_years IS NOT NULL
    UNION ALL SELECT 'lab', test_name, test_value, 30 FROM charted_lab_values
    UNION ALL SELECT 'cohort', 'max_hba1c', max_hba1c, greatest(5, count(*) OVER () // 3) FROM high_risk_patients
    UNION ALL
    SELECT 'cohort', 'pathogenic_variant_count', pathogenic_variant_count,
           greatest(5, max(pathogenic_variant_count) OVER ())
    FROM high_risk_patients
), frames AS (
    SELECT chart, series, bins, count(*) AS total, min(x) - 0.5 * (min(x) = max(x))::INT AS low,
           max(x) + 0.5 * (min(x) = max(x))::INT AS high
    FROM points
    GROUP BY ALL
), counts AS (
    SELECT chart, series, least(($whole(x) - $whole(low)) * bins // ($whole(high) - $whole(low)), bins - 1) AS bin_no,
           count(*) AS members
    FROM points JOIN frames USING (chart, series, bins)
    GROUP BY ALL
)
SELECT chart, series, bin_no::BIGINT AS bin_no, low + (high - low) * bin_no / bins AS bin_low,
       low + (high - low) * (bin_no + 1) / bins AS bin_high, coalesce(members, 0) AS members, total
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM frames)
LEFT JOIN counts USING (chart, series, bin_no)
