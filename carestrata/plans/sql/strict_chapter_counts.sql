WITH placed AS (
    SELECT ingest_seq, patient_id, chapter AS letter_chapter,
           CASE WHEN coalesce(icd10_code, '') = '' THEN 'Unknown'
                ELSE coalesce(arg_min(chapter_name, line_no), 'Other') END AS strict_chapter
    FROM diagnosis_chapters
    LEFT JOIN icd10_chapters
           ON regexp_matches(icd10_code, '^[A-Z]\d[\dA-Z]') AND len(string_split(code_range, '-')) = 2
          AND icd10_code[:3] BETWEEN split_part(code_range, '-', 1) AND split_part(code_range, '-', 2)
    GROUP BY ingest_seq, patient_id, chapter, icd10_code
)
SELECT strict_chapter AS chapter, count(*) AS diagnosis_count, count(DISTINCT patient_id) AS patient_count,
       count(*) FILTER (strict_chapter <> letter_chapter) AS moved_count
FROM placed
GROUP BY strict_chapter
