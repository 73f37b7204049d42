SELECT * EXCLUDE (received_at, missing_significance, reliable, copy) FROM variant_rows WHERE copy = 1 AND reliable
