SELECT table_name, 'analytic' AS kind, row_count FROM analytic_table_sizes
UNION ALL SELECT 'age_histogram', 'chart', count(*) FROM age_histogram
UNION ALL SELECT 'lab_density_histogram', 'chart', count(*) FROM lab_density_histogram
UNION ALL SELECT 'lab_kernel_density', 'chart', count(*) FROM lab_kernel_density
UNION ALL SELECT 'variant_scatter_grid', 'chart', count(*) FROM variant_scatter_grid
UNION ALL SELECT 'high_risk_histograms', 'chart', count(*) FROM high_risk_histograms
UNION ALL SELECT 'quality_overview', 'chart', count(*) FROM quality_overview
