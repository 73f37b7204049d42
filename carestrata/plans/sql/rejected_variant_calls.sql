SELECT ingest_seq, variant_id, patient_id, read_depth, allele_frequency, (read_depth < 20) IS TRUE AS low_depth,
       (allele_frequency <= 0 OR allele_frequency > 1) IS TRUE AS invalid_frequency, missing_significance,
       read_depth IS NULL OR allele_frequency IS NULL AS missing_number
FROM variant_rows
WHERE copy = 1 AND NOT reliable
