WITH links AS (SELECT DISTINCT gene, unnest(associated_cancers) AS cancer FROM gene_reference),
carriers AS (
    SELECT cancer, patient_id, count(ingest_seq) AS calls, count(DISTINCT links.gene) AS genes
    FROM links
    LEFT JOIN pathogenic_calls v ON $trim(v.gene) = links.gene
    WHERE cancer IS NOT NULL
    GROUP BY ALL
)
SELECT cancer, sum(calls)::BIGINT AS variant_count, count(patient_id) AS carrier_count,
       count(patient_id) FILTER (genes >= 2) AS multi_gene_carriers
FROM carriers
GROUP BY cancer
