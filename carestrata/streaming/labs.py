"""Streaming jobs that monitor lab results."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from carestrata.clinical.cleaning import LAB_CLEANER
from carestrata.clinical.labs import filter_critical_results
from carestrata.feeds import LAB_RESULTS, RECEIVED_AT
from carestrata.lake.merge import MergeTable
from carestrata.streaming.job import StreamJob
from carestrata.workspace import cached

LATE_AFTER_DAYS = 7


class CriticalLabAlerts(StreamJob):
    """Appends one alert for each critical lab value.

    Redelivered results are deduplicated, but a result revised to a different critical value raises a new alert.
    Only critical rows reach the state store.
    """

    inputs = {LAB_RESULTS.name: LAB_RESULTS.schema}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ranges: DataFrame,
        *,
        inbox: str | None = None,
    ):
        super().__init__(spark, folder, inbox=inbox)
        self.ranges = ranges

    def writer(self, lab_results: DataFrame) -> DataStreamWriter:
        dedup_keys = [
            "lab_result_id",
            "patient_id",
            "test_name",
            "test_value",
            "collection_date",
        ]
        is_low = col("test_value") < col("critical_low")
        alerts = filter_critical_results(
            LAB_CLEANER.standardise(lab_results), self.ranges
        ).select(
            *dedup_keys,
            when(is_low, "low").otherwise("high").alias("direction"),
            when(is_low, col("critical_low"))
            .otherwise(col("critical_high"))
            .alias("critical_bound"),
        )
        return (
            alerts.dropDuplicates(dedup_keys)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/alerts")
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/alerts")


class DailyLabCounts(StreamJob):
    """Counts received rows, unusable values and late arrivals per lab site and collection date."""

    inputs = {LAB_RESULTS.name: LAB_RESULTS.schema}
    _DAY = ("site_name", "collection_date")

    @cached_property
    def table(self) -> MergeTable:
        schema = StructType.fromDDL(
            "site_name string, collection_date date, row_count long, unusable_count long, late_count long,"
            " max_delay_days int"
        )
        return MergeTable(
            self.spark, f"{self.folder}/daily_counts", schema, "collection_date"
        )

    def writer(self, lab_results: DataFrame) -> DataStreamWriter:
        delay_days = datediff(col(RECEIVED_AT).cast("date"), "collection_date")
        daily_counts = (
            LAB_CLEANER.standardise(lab_results)
            .groupBy(*self._DAY)
            .agg(
                count("*").alias("row_count"),
                count_if(isnull("test_value")).alias("unusable_count"),
                count_if(delay_days > LATE_AFTER_DAYS).alias("late_count"),
                F.max(delay_days).alias("max_delay_days"),
            )
        )
        return daily_counts.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updated_counts: DataFrame, batch_id: int) -> None:
        # The table skips a replayed micro-batch, but Spark must still compute it to commit the aggregation state.
        with cached(updated_counts):
            self.table.replace(
                updated_counts.select(*self._DAY), updated_counts, batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read()
