"""Jobs that analyse variant calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import genomics
from carestrata.plans.context import open_records


def variant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five genes with the most pathogenic variants and describe their allele frequencies."""
    return genomics.find_variant_hotspots(
        open_records(spark, data_dir).pathogenic_variants
    )


def cancer_risk_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pathogenic variant carriers for each cancer associated with the affected genes."""
    records = open_records(spark, data_dir)
    return genomics.count_carriers_by_cancer(records.variants, records.genes)


def recurrent_variant_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants that recur across patients, and those with conflicting classifications."""
    return genomics.find_recurrent_loci(open_records(spark, data_dir).variants)


def gene_diagnosis_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute odds ratios per gene to find conditions that are more common in pathogenic variant carriers."""
    records = open_records(spark, data_dir)
    return genomics.compute_gene_condition_odds_ratios(
        records.variants, records.diagnoses
    )
