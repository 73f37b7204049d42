"""Input and output helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from carestrata.clinical.records import CleanRecords
from carestrata.feeds import FEEDS, Feed
from carestrata.lake.batch import LakeBatch
from carestrata.lake.releases import Release
from carestrata.lake.zone import Zone
from carestrata.sources.deliveries import DeliveryFolder
from carestrata.sources.export import export_tables
from carestrata.sources.tables import Period, TableFolder
from carestrata.workspace import new_workspace, scratch_space

AS_OF_SETTING = "spark.carestrata.asOf"
DEFAULT_AS_OF = date(2026, 4, 25)


def reporting_date(spark: SparkSession) -> date:
    """Return the as-of date for computing ages. It comes from config, not the clock, so reruns are reproducible."""
    return date.fromisoformat(spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF.isoformat()))


def open_records(spark: SparkSession, data_dir: str) -> CleanRecords:
    return CleanRecords(TableFolder(spark, data_dir), reporting_date(spark))


def export_site_files(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    received: Period | None = None,
) -> DeliveryFolder:
    """Export the stored feeds and lookups unchanged to a scratch directory, in the sites' file formats."""
    site_files = DeliveryFolder(spark, new_workspace(spark, "site-files"))
    export_tables(TableFolder(spark, data_dir, received), site_files, feeds)
    return site_files


def build_lake(
    spark: SparkSession, data_dir: str, lake_dir: str, received: Period | None = None
) -> Release:
    """Run the lake batch on temporary files from ``export_site_files``, which are deleted afterwards."""
    with scratch_space(spark):
        input_dir = export_site_files(spark, data_dir, received=received).path
        return LakeBatch(spark, input_dir, lake_dir, reporting_date(spark)).run()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return str(output_dir) if output_dir else new_workspace(spark, "lake")


def output_zone(spark: SparkSession, output_dir: str | None, zone_name: str) -> Zone:
    return Zone(spark, f"{output_folder(spark, output_dir)}/{zone_name}")
