"""Streaming ingestion of inbound text files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, octet_length, when
from pyspark.sql.streaming import DataStreamWriter

from carestrata.feeds import INBOUND_FILES, INBOUND_SCHEMA, RECEIVED_AT, Feed
from carestrata.lake.zone import write_parquet
from carestrata.sources import inbound
from carestrata.streaming.job import StreamJob
from carestrata.workspace import cached, run_concurrently


class FileIntake(StreamJob):
    """Validates each file once, stages its records or quarantines it, and records the outcome in a ledger.

    Each micro-batch overwrites its own partition of every table, so replays are idempotent.
    """

    inputs = {INBOUND_FILES: INBOUND_SCHEMA}

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return inbound.parse_files(
            inbound.distinct_files(files)
        ).writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(table: str, df: DataFrame) -> None:
            write_parquet(df, f"{self.folder}/{table}/batch={batch_id}")

        is_loadable = col("status").isin(*inbound.LOADABLE_STATUSES)
        key_error = when(~is_loadable, "no key field")
        with cached(batch_df):
            outputs = {
                f"staging/{feed.name}": feed.flatten(
                    inbound.records(batch_df.filter(is_loadable), feed)
                )
                for feed in inbound.INBOUND_FEEDS
            }
            outputs["quarantine"] = inbound.extract_rejects(
                batch_df.withColumn("problem", coalesce("problem", key_error))
            )
            run_concurrently(
                self.spark,
                [partial(write_partition, table, df) for table, df in outputs.items()],
            )
            ledger_entries = batch_df.select(
                *inbound.REPORT_COLUMNS,
                RECEIVED_AT,
                octet_length("file_text").cast("long").alias("size_bytes"),
                when(is_loadable, inbound.valid_record_count())
                .otherwise(0)
                .alias("records_loaded"),
            )
            write_partition("ledger", ledger_entries)

    def staged(self, feed: Feed) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/staging/{feed.name}")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def ledger(self) -> DataFrame:
        """Return one row per processed file. A file is added only after its records are written."""
        return self.spark.read.parquet(f"{self.folder}/ledger")

    def result(self) -> DataFrame:
        """Return the file count, total bytes and loaded record count per dataset and status."""
        return (
            self.ledger()
            .groupBy("dataset", "status")
            .agg(
                count("*").alias("file_count"),
                F.sum("size_bytes").alias("size_bytes"),
                F.sum("records_loaded").alias("records_loaded"),
            )
        )
