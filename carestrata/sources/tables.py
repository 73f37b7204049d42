"""Readers for feeds and lookups stored as Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from carestrata.feeds import INBOUND_FILES, INBOUND_SCHEMA, RECEIVED_AT, Feed, Lookup

Period = tuple[date | None, date | None]


def received_between(start: date | None, end: date | None) -> Column:
    """Build a filter for rows received in ``[start, end)`` that supports predicate pushdown. None means unbounded."""
    bounds = [
        f"{RECEIVED_AT} {op} TIMESTAMP_NTZ '{day}'"
        for op, day in [(">=", start), ("<", end)]
        if day
    ]
    return expr(" AND ".join(bounds) or "TRUE")


class TableFolder:
    """A directory with one ``<name>.parquet`` file or subdirectory for each table in ``carestrata.feeds``.

    If ``received`` is given, feeds are filtered to that ``(start, end)`` period using ``received_between``.
    """

    def __init__(self, spark: SparkSession, path: str, received: Period | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.received = received

    def feed(self, feed: Feed) -> DataFrame:
        df = self._read(feed.name, feed.schema)
        return df.filter(received_between(*self.received)) if self.received else df

    def numbers_rows(self, feed: Feed) -> bool:
        return True

    def lookup(self, lookup: Lookup) -> DataFrame:
        return self._read(lookup.name, lookup.schema)

    def inbound_files(self) -> DataFrame:
        return self._read(INBOUND_FILES, INBOUND_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
