"""Incremental loads that merge new deliveries into existing tables without a full reload."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from carestrata.clinical.cleaning import LAB_CLEANER, PATIENT_CLEANERS
from carestrata.clinical.patients import (
    PATIENT_KEY,
    PATIENT_SCHEMA,
    flag_orphans,
    with_age,
)
from carestrata.clinical.records import LAB_FACTS
from carestrata.feeds import LAB_RESULTS, RECEIVED_AT
from carestrata.functions.nulls import not_null
from carestrata.lake.merge import MergeTable
from carestrata.lake.zone import write_parquet
from carestrata.operators.dedup import deduplicate
from carestrata.operators.joins import join_skewed
from carestrata.operators.reshape import union_all
from carestrata.sources import inbound
from carestrata.workspace import materialize, run_concurrently, small_table


def lab_result_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the target table for ``merge_lab_results``."""
    schema = (
        LAB_CLEANER.standardise(small_table(spark, LAB_RESULTS.schema))
        .drop(RECEIVED_AT)
        .schema
    )
    return MergeTable(spark, path, schema, LAB_RESULTS.key, LAB_FACTS.partition_by)


def merge_lab_results(
    table: MergeTable, raw_df: DataFrame, quarantine_path: str
) -> None:
    """Upsert raw lab results, replacing the entire row with the latest revision of each result.

    Results are matched by ID across all partitions, since a revision may correct the test name. Results without
    an ID could never be updated, so they are quarantined.
    """
    has_id = isnotnull(LAB_RESULTS.key)
    results_df = LAB_CLEANER.standardise(raw_df.filter(has_id)).select(
        *table.schema.names
    )
    run_concurrently(
        table.spark,
        [
            lambda: table.upsert(results_df, [LAB_RESULTS.key], keep="last"),
            lambda: write_parquet(raw_df.filter(~has_id), quarantine_path),
        ],
    )


def merge_patient_files(
    table: MergeTable, files_df: DataFrame, as_of: date, quarantine_path: str
) -> DataFrame:
    """Upsert records from inbound patient files into the unified patient table.

    The latest record for each patient replaces the entire existing row. Returns the merged table with a
    ``merge_action`` column marking each row as inserted, updated or untouched.
    """
    parsed_df = inbound.parse_files(
        inbound.distinct_files(
            files_df, *[cleaner.feed for cleaner in PATIENT_CLEANERS]
        )
    )
    standardized_df = materialize(
        union_all(
            cleaner.standardise(inbound.records(parsed_df, cleaner.feed)).withColumn(
                "dataset", lit(cleaner.feed.name)
            )
            for cleaner in PATIENT_CLEANERS
        ),
        "delivered-patients",
    )
    has_id = coalesce(col("patient_id") != "", lit(False))
    missing_id_df = standardized_df.filter(~has_id).select(
        "file_path",
        "dataset",
        "record_no",
        lit("no patient id").alias("reason"),
        to_json(struct(*PATIENT_SCHEMA.names)).alias("content"),
    )
    incoming_df = with_age(standardized_df.filter(has_id), as_of)
    # Existing rows have no arrival timestamp and descending order puts nulls last, so incoming rows take precedence.
    latest_first = [desc(RECEIVED_AT), desc("file_path"), desc("record_no")]

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        return deduplicate(
            union_all([existing_df, incoming_df]), PATIENT_KEY, latest_first
        )

    existing_keys_df = table.read().select(
        *PATIENT_KEY, lit("updated").alias("merge_action")
    )
    run_concurrently(
        table.spark,
        [
            lambda: table.merge(incoming_df, PATIENT_KEY, apply_updates),
            lambda: write_parquet(
                inbound.extract_rejects(parsed_df).unionByName(missing_id_df),
                quarantine_path,
            ),
        ],
    )
    actions_df = (
        incoming_df.select(*PATIENT_KEY)
        .distinct()
        .join(existing_keys_df, list(PATIENT_KEY), "left")
    )
    return (
        table.read()
        .join(
            actions_df.fillna("inserted", ["merge_action"]), list(PATIENT_KEY), "left"
        )
        .select(
            *table.schema.names,
            coalesce("merge_action", lit("untouched")).alias("merge_action"),
        )
    )


def store_flagged_facts(
    facts_df: DataFrame, patients_df: DataFrame, path: str
) -> MergeTable:
    """Create a fact table partitioned by its orphan flag, so orphan records can be read separately."""
    flagged_df = flag_orphans(facts_df, patients_df).withColumn(
        "resolved_on", lit(None).cast("date")
    )
    table = MergeTable(
        facts_df.sparkSession,
        path,
        flagged_df.schema,
        "patient_id",
        partition_by=["orphan_record"],
    )
    table.append(flagged_df, version=0)
    return table


def reconcile_orphans(table: MergeTable, new_registrations_df: DataFrame) -> None:
    """Clear the orphan flag for newly registered patients and set ``resolved_on`` to their first arrival date."""
    arrivals_df = (
        new_registrations_df.filter(not_null("patient_id"))
        .groupBy("patient_id")
        .agg(F.min(RECEIVED_AT).cast("date").alias("arrived_on"))
    )
    is_resolved = col("orphan_record") & isnotnull("arrived_on")

    def resolve_orphans(existing_df: DataFrame) -> DataFrame:
        return join_skewed(
            existing_df, arrivals_df, ["patient_id"], "left"
        ).withColumns(
            {
                "resolved_on": when(is_resolved, col("arrived_on")).otherwise(
                    col("resolved_on")
                ),
                "orphan_record": col("orphan_record") & ~is_resolved,
            }
        )

    table.merge(
        arrivals_df.withColumn("orphan_record", lit(True)),
        ["patient_id", "orphan_record"],
        resolve_orphans,
    )
