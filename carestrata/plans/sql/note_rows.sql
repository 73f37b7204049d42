-- Every row of the note feed, tidied but not yet typed. Copy 1 is the row that is kept.
SELECT *, row_number() OVER (PARTITION BY note_id ORDER BY ingest_seq) AS copy
FROM (
    SELECT ingest_seq, $cell(note_id) AS note_id, $cell(patient_id) AS patient_id,
           $cell(note_category) AS note_category, $cell(expected_category) AS expected_category,
           $cell(note_date) AS note_date, $cell(author) AS author, $cell(word_count) AS word_count,
           $cell(is_addendum) AS is_addendum, received_at
    FROM clinical_notes_metadata
)
