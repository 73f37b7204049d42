"""Analyses of reliable variant calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from carestrata.clinical.conditions import patient_conditions
from carestrata.functions.codes import is_benign, is_pathogenic
from carestrata.functions.nulls import not_null
from carestrata.functions.numbers import round_statistic
from carestrata.functions.text import empty_as_null, trim_whitespace
from carestrata.operators.distributions import quantile, rank_values, value_counts
from carestrata.operators.joins import join_lookup, join_skewed

TOP_GENES = 5

HALDANE_CORRECTION = 0.5
"""Added to each cell of a 2x2 contingency table, so that a zero count still gives a finite odds ratio."""


def pathogenic_calls(variants: DataFrame) -> DataFrame:
    return variants.filter(is_pathogenic())


def find_variant_hotspots(variants: DataFrame, top_n: int = TOP_GENES) -> DataFrame:
    """Return the ``top_n`` genes by pathogenic variant count, with allele frequency statistics and carrier counts."""
    calls = pathogenic_calls(variants).filter(not_null("gene"))
    frequency_stats = (
        rank_values(value_counts(calls, ["gene"], "allele_frequency"), ["gene"])
        .groupBy("gene")
        .agg(
            round_statistic(F.max("mean"), 4).alias("mean_allele_frequency"),
            round_statistic(quantile(0.25), 4).alias("af_p25"),
            round_statistic(quantile(0.75), 4).alias("af_p75"),
        )
    )
    return (
        calls.groupBy("gene")
        .agg(
            count("variant_id").alias("variant_count"),
            count_distinct("patient_id").alias("unique_patients"),
        )
        .join(frequency_stats, "gene")
        .select(
            "gene",
            "variant_count",
            "mean_allele_frequency",
            "af_p25",
            "af_p75",
            "unique_patients",
        )
        .orderBy(desc("variant_count"), "gene")
        .limit(top_n)
    )


def count_carriers_by_cancer(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Count pathogenic calls and carriers across the genes associated with each cancer in the gene lookup."""
    gene_cancers = genes.select(
        "gene",
        explode(array_distinct(array_compact("associated_cancers"))).alias("cancer"),
    )
    calls = pathogenic_calls(variants).select(
        trim_whitespace("gene").alias("gene"), "patient_id"
    )
    is_carrier = isnotnull("patient_id")
    counts = (
        join_lookup(calls, gene_cancers, ["gene"], "inner")
        .groupBy("cancer", "patient_id")
        .agg(
            count("*").alias("calls"),
            (F.min("gene") < F.max("gene")).alias("several_genes"),
        )
        .groupBy("cancer")
        .agg(
            F.sum("calls").alias("variant_count"),
            count_if(is_carrier).alias("carrier_count"),
            count_if(is_carrier & col("several_genes")).alias("multi_gene_carriers"),
        )
    )
    return (
        gene_cancers.select("cancer")
        .distinct()
        .join(counts, "cancer", "left")
        .fillna(0)
    )


def find_recurrent_loci(variants: DataFrame, min_patients: int = 2) -> DataFrame:
    """Return exact variants found in at least ``min_patients`` patients, flagging conflicting classifications."""
    variant_key = ["chromosome", "base_position", "ref_allele", "alt_allele"]
    return (
        variants.filter(not_null(*variant_key))
        .withColumns(
            {
                name: trim_whitespace(name)
                for name in ("chromosome", "ref_allele", "alt_allele")
            }
        )
        .groupBy(*variant_key)
        .agg(
            count("*").alias("call_count"),
            count_distinct("patient_id").alias("patient_count"),
            avg("allele_frequency").alias("mean_allele_frequency"),
            count_if(is_pathogenic()).alias("pathogenic_calls"),
            count_if(is_benign()).alias("benign_calls"),
        )
        .filter(col("patient_count") >= min_patients)
        .withColumn(
            "conflicting", (col("pathogenic_calls") > 0) & (col("benign_calls") > 0)
        )
    )


def compute_gene_condition_odds_ratios(
    variants: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Compute the 2x2 contingency table and odds ratio for each gene-condition pair among sequenced patients.

    Every patient also gets a null gene and a null condition as wildcards. A single aggregation then yields the
    joint counts, both marginal totals and the grand total, and only pairs observed in a carrier are generated.
    """
    wildcard = array(lit(None).cast("string"))
    pathogenic_gene = when(is_pathogenic(), empty_as_null(trim_whitespace("gene")))
    patient_genes = (
        variants.filter(not_null("patient_id"))
        .select(
            "patient_id",
            explode(array_union(wildcard, array(pathogenic_gene))).alias("gene"),
        )
        .distinct()
    )
    conditions = coalesce(concat(wildcard, "categories"), wildcard)
    gene_window = Window.partitionBy("gene")
    category_window = Window.partitionBy("category")
    pair_counts = (
        join_skewed(
            patient_genes, patient_conditions(diagnoses), ["patient_id"], "left"
        )
        .select("gene", explode(conditions).alias("category"))
        .groupBy("gene", "category")
        .agg(count("*").alias("carriers_with"))
        .withColumn("carriers", F.max("carriers_with").over(gene_window))
        .withColumns(
            {
                "affected": F.max("carriers_with").over(category_window),
                "population": F.max("carriers").over(category_window),
            }
        )
        .filter(not_null("gene", "category"))
    )
    joint_count = col("carriers_with")
    contingency_table = pair_counts.select(
        "gene",
        "category",
        joint_count,
        (col("carriers") - joint_count).alias("carriers_without"),
        (col("affected") - joint_count).alias("others_with"),
        (col("population") - col("carriers") - col("affected") + joint_count).alias(
            "others_without"
        ),
    )

    def apply_correction(column: str) -> Column:
        return col(column) + HALDANE_CORRECTION

    numerator = apply_correction("carriers_with") * apply_correction("others_without")
    return contingency_table.withColumn(
        "odds_ratio",
        numerator
        / (apply_correction("carriers_without") * apply_correction("others_with")),
    )
