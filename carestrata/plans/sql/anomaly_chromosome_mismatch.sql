SELECT ingest_seq, patient_id, 'A5_genomics_chromosome_mismatch' AS anomaly_type,
       printf('Gene %s listed on %s but expected %s', g.gene, coalesce($trim(v.chromosome), 'None'), g.chromosome)
           AS detail,
       'medium' AS severity
FROM clean_genomics_variants v
JOIN gene_reference g ON g.gene = $trim(v.gene)
WHERE g.chromosome <> '' AND ($trim(v.chromosome) = g.chromosome) IS NOT TRUE
