"""Jobs that read, validate and land inbound files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from carestrata import feeds
from carestrata.clinical.audits import column_profile
from carestrata.clinical.chapters import with_range_ends
from carestrata.feeds import RECEIVED_AT, Feed
from carestrata.lake.raw import land_inbound_files
from carestrata.operators.reshape import union_all
from carestrata.plans.context import export_site_files, output_zone
from carestrata.sources import inbound
from carestrata.sources.tables import TableFolder
from carestrata.workspace import run_concurrently


def raw_zone_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each inbound file byte for byte in the raw zone, with its size and checksum."""
    return land_inbound_files(
        TableFolder(spark, data_dir).inbound_files(),
        output_zone(spark, output_dir, "raw"),
    )


def ingest_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feeds in the sites' file formats, read them back, and compute control totals per column."""
    site_files = export_site_files(spark, data_dir)
    site_files.check()

    def profile_feed(feed: Feed) -> DataFrame:
        return column_profile(site_files.feed(feed), feed)

    return union_all(
        run_concurrently(spark, [partial(profile_feed, feed) for feed in feeds.FEEDS])
    )


def read_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lookups as keyed JSON and CSV, read them back, and return the typed entries."""
    site_files = export_site_files(spark, data_dir, feeds=())

    def select_entries(
        df: DataFrame, lookup: feeds.Lookup, label_col: str, *extra_cols: Column | str
    ) -> DataFrame:
        key = col(lookup.schema.names[0]).cast("string")
        common_cols = [
            lit(lookup.name).alias("lookup"),
            key.alias("entry_key"),
            col(label_col).alias("label"),
        ]
        return df.select(*common_cols, *extra_cols)

    bound_cols = ("normal_low", "normal_high", "critical_low", "critical_high")
    cancers = array_join("associated_cancers", "|").alias("cancers")
    chapters = with_range_ends(site_files.lookup(feeds.CHAPTERS))
    return union_all(
        [
            select_entries(
                site_files.lookup(feeds.LAB_RANGES),
                feeds.LAB_RANGES,
                "unit",
                *bound_cols,
            ),
            select_entries(
                site_files.lookup(feeds.GENES),
                feeds.GENES,
                "full_name",
                "chromosome",
                cancers,
            ),
            select_entries(
                chapters, feeds.CHAPTERS, "chapter_name", "range_low", "range_high"
            ),
        ]
    )


def read_diagnosis_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the backlog of diagnosis CSV files using each file's header, and quarantine malformed data."""
    return _read_backlog(spark, data_dir, feeds.DIAGNOSES, output_dir)


def read_patient_json_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and flatten the backlog's JSON arrays of nested patient records, and quarantine malformed files."""
    return _read_backlog(spark, data_dir, feeds.BETA_PATIENTS, output_dir)


def read_medication_json_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the backlog's JSON arrays of medication orders into string columns, and quarantine malformed files."""
    return _read_backlog(spark, data_dir, feeds.MEDICATIONS, output_dir)


def _read_backlog(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    parsed_files = inbound.parse_files(
        inbound.distinct_files(TableFolder(spark, data_dir).inbound_files(), feed)
    )
    output_zone(spark, output_dir, "quarantine").write(
        feed.name, inbound.extract_rejects(parsed_files)
    )
    return feed.flatten(inbound.records(parsed_files, feed)).drop(RECEIVED_AT)


def inbound_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inbound file against its feed's schema to catch breaking changes before loading."""
    files = inbound.distinct_files(TableFolder(spark, data_dir).inbound_files())
    return inbound.parse_files(files).select(*inbound.REPORT_COLUMNS)
