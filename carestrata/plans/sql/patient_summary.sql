WITH bands(band, low, high) AS (
    VALUES ('0-17', 0, 18), ('18-34', 18, 35), ('35-49', 35, 50), ('50-64', 50, 65), ('65-79', 65, 80), ('80+', 80, 120)
), figures AS (
    SELECT unnest(['age_mean', 'age_median', 'age_std', 'age_min', 'age_max', 'age_p25', 'age_p75']) AS metric,
           'all' AS "group",
           unnest([avg(age_years), median(age_years), stddev_samp(age_years), min(age_years), max(age_years),
                   quantile_cont(age_years, 0.25), quantile_cont(age_years, 0.75)]) AS figure
    FROM unify_patients
    UNION ALL SELECT 'patient_count', 'sex_' || sex, count(*) FROM unify_patients GROUP BY sex
    UNION ALL
    SELECT 'patient_pct', 'sex_' || sex, 100 * count(*) / sum(count(*)) OVER () FROM unify_patients GROUP BY sex
    UNION ALL SELECT 'patient_count', 'site_' || site_id, count(*) FROM unify_patients GROUP BY site_id
    UNION ALL
    SELECT 'age_bin_count', 'age_' || band, count(age_years)
    FROM bands LEFT JOIN unify_patients ON age_years >= low AND age_years < high
    GROUP BY band
)
SELECT metric, "group", $round2(figure) AS value FROM figures
