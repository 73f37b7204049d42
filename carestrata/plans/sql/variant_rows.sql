-- Every row of the variant feed with converted values. Copy 1 is the row that is kept, if it is reliable.
WITH typed AS (
    SELECT ingest_seq, variant_id, patient_ref AS patient_id, gene, chromosome, base_position, ref_allele, alt_allele,
           variant_type, CASE WHEN NOT isnan(allele_frequency) THEN allele_frequency END AS allele_frequency,
           CASE WHEN regexp_full_match($trim(read_depth), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast($trim(read_depth) AS DOUBLE) END AS read_depth,
           clinical_significance, $date(sample_date) AS sample_date, sequencing_platform, received_at,
           coalesce($trim(clinical_significance), '') = '' AS missing_significance
    FROM genomics_variants
)
SELECT *,
       (read_depth >= 20 AND allele_frequency > 0 AND allele_frequency <= 1 AND NOT missing_significance)
           IS TRUE AS reliable,
       row_number() OVER (PARTITION BY variant_id ORDER BY ingest_seq) AS copy
FROM typed
