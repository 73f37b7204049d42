"""A data lake zone: a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from carestrata.lake.files import FileSet
from carestrata.sources.storage import Storage


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table, so repeated writes are idempotent.

    Partitioned tables are rebalanced, which lets adaptive query execution coalesce small partitions into fewer files
    and split skewed partitions across tasks.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


class Zone:
    """A collection of named tables under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.storage = Storage(spark)
        self._schemas: dict[str, StructType] = {}

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def path_of(self, entry: str) -> str:
        return f"{self.path}/{entry}"

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, optionally partitioned by a string column, and read it back."""
        path = self.path_of(table)
        write_parquet(rows, path, partition_by)
        if partition_by and not self._partition_column(table):
            # An empty partitioned write produces no data files, so write an unpartitioned one to preserve the schema.
            write_parquet(rows.limit(0), path)
        self._schemas[table] = rows.schema
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        if table not in self._schemas:
            # Read the partition column as a string; Spark would otherwise infer its type from the directory names.
            partition_column = self._partition_column(table)
            inferred_schema = self.spark.read.parquet(self.path_of(table)).schema
            fields = [
                (
                    StructField(field.name, StringType())
                    if field.name == partition_column
                    else field
                )
                for field in inferred_schema
            ]
            self._schemas[table] = StructType(fields)
        return self.spark.read.schema(self._schemas[table]).parquet(self.path_of(table))

    def parquet_files(self, within: Sequence[str] | None = None) -> FileSet:
        """List the zone's Parquet data files, optionally limited to the entries named in ``within``."""
        return FileSet.under(self.spark, self.path, within).data_files(".parquet")

    def _partition_column(self, table: str) -> str | None:
        partition_dirs = self.storage.names_descending(self.path_of(table), "*=*")
        return next((dir_name.partition("=")[0] for dir_name in partition_dirs), None)
