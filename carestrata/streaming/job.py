"""Base class for streaming jobs, covering input directories, checkpointing and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from carestrata.sources.storage import Storage
from carestrata.sources.tables import received_between
from carestrata.workspace import run_concurrently

MAX_BYTES_PER_BATCH = 64 << 30


class StreamJob(ABC):
    """A streaming job that reads Parquet files as they arrive in ``<inbox>/<table name>``.

    Output tables, the checkpoint and the default inbox are stored under ``folder``. Restarting with the same
    folder resumes from the checkpoint with exactly-once semantics.
    """

    inputs: ClassVar[Mapping[str, StructType]]
    """Input schemas, keyed by table name."""

    def __init__(self, spark: SparkSession, folder: str, *, inbox: str | None = None):
        self.spark = spark
        self.folder = str(folder)
        self.inbox = inbox or f"{folder}/inbox"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink from one stream per entry in ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if unset."""
        streams = map(self._follow, self._inbox_paths(), self.inputs.values())
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(*streams)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def deliver(self, *tables: DataFrame) -> None:
        """Append rows to the inbox, given one DataFrame per entry in ``inputs``."""
        write_tasks = [
            partial(df.write.mode("append").parquet, path)
            for path, df in zip(self._inbox_paths(), tables, strict=True)
        ]
        run_concurrently(self.spark, write_tasks)

    def backfill(self, *tables: DataFrame, stops: Sequence[date] = ()) -> DataFrame:
        """Replay historical data through the job in arrival order and return the result.

        The job stops at each date in ``stops``, then restarts from its checkpoint to process the next period.
        """
        for period in pairwise([None, *sorted(stops), None]):
            self.deliver(*[df.filter(received_between(*period)) for df in tables])
            self.catch_up()
        return self.result()

    def _follow(self, path: str, schema: StructType) -> DataFrame:
        Storage(self.spark).make_folder(path)
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
            .parquet(path)
        )

    def _inbox_paths(self) -> list[str]:
        return [f"{self.inbox}/{name}" for name in self.inputs]
