SELECT * EXCLUDE (received_at, copy) REPLACE ($date(note_date) AS note_date) FROM note_rows WHERE copy = 1
