SELECT * EXCLUDE (received_at, impossible, copy) FROM lab_rows WHERE copy = 1
