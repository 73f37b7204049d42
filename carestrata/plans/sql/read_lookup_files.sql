SELECT 'lab_test_ranges' AS lookup, test_name AS entry_key, unit AS label, normal_low, normal_high, critical_low,
       critical_high
FROM lab_test_ranges
UNION ALL BY NAME
SELECT 'gene_reference' AS lookup, gene AS entry_key, full_name AS label, chromosome,
       CASE WHEN associated_cancers IS NOT NULL THEN coalesce(array_to_string(associated_cancers, '|'), '') END
           AS cancers
FROM gene_reference
UNION ALL BY NAME
SELECT 'icd10_chapters' AS lookup, (row_number() OVER (ORDER BY line_no))::VARCHAR AS entry_key,
       chapter_name AS label, ends[1] AS range_low, ends[2] AS range_high
FROM (
    SELECT *, CASE WHEN len(string_split(code_range, '-')) = 2 THEN string_split(code_range, '-') END AS ends
    FROM icd10_chapters
)
