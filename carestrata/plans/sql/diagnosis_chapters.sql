WITH ranges AS (
    SELECT line_no, chapter_name, code_range[1] AS first_letter, split_part(code_range, '-', 2)[1] AS last_letter,
           try_cast(split_part(code_range, '-', 1)[2:] AS INT) AS low,
           try_cast(split_part(code_range, '-', 2)[2:] AS INT) AS high
    FROM icd10_chapters
    WHERE regexp_full_match(code_range, '[^-]\d+-[^-]\d+')
), codes AS (
    SELECT *, icd10_code[1] AS letter, ('0' || regexp_replace(icd10_code[:4], '\D', '', 'g'))::INT AS number
    FROM clean_diagnoses
)
SELECT ingest_seq, patient_id, icd10_code,
       CASE WHEN coalesce(icd10_code, '') = '' THEN 'Unknown'
            ELSE coalesce(arg_min(chapter_name, line_no), 'Other') END AS chapter
FROM codes
LEFT JOIN ranges
       ON letter BETWEEN first_letter AND last_letter AND (first_letter <> last_letter OR number BETWEEN low AND high)
GROUP BY ingest_seq, patient_id, icd10_code
