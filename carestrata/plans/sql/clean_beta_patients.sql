SELECT * EXCLUDE (received_at, inverted, sex_missing, dataset, copy)
FROM registration_rows
WHERE site_id = 'BETA' AND copy = 1
