"""Joins that tolerate data skew: lookup, skew, as-of and range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    floor,
    last,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from carestrata.functions.nulls import not_null
from carestrata.functions.quoting import make_unique_name

MAX_BROADCAST_ROWS = 100_000
MAX_HASHED_ROWS_PER_TASK = 1_000_000
PERIOD_BUCKET_DAYS = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a lookup table, broadcasting it if it has at most ``max_rows`` rows and using ``join_skewed`` otherwise."""
    if len(lookup.select().take(max_rows + 1)) <= max_rows:
        return df.join(broadcast(lookup), list(on), how)
    return join_skewed(df, lookup, on, how)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join strategy hint, based on row count, to a materialized table that larger tables will join on id.

    Spark estimates table size from compressed files, so a million ids look small enough to broadcast even though they
    take hundreds of MB per join. Tables over the broadcast limit get a shuffle hash join, which avoids sorting the
    larger side, or a sort-merge join if they are also too large to hash per partition.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if row_count <= MAX_BROADCAST_ROWS:
        return df
    return df.hint(
        "shuffle_hash"
        if row_count <= MAX_HASHED_ROWS_PER_TASK * num_partitions
        else "merge"
    )


def join_skewed(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``other``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An aggregation on the join key, before or
    after the join, silently disables the split. Adding a hash of the key to the join keys forces dedicated
    shuffles, so the split is always possible. Spark still broadcasts ``other`` if it turns out to be small.
    The hash is the first sort key, because integers compare faster than ids with a common prefix.
    """
    hash_col = make_unique_name("_key_hash", [*df.columns, *other.columns])
    left, right = (side.withColumn(hash_col, F.hash(*on)) for side in (df, other))
    return left.join(right, [hash_col, *on], how).drop(hash_col)


def filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``df`` by the keys in ``other`` using a null-safe semi join, or an anti join with ``how="anti"``."""
    key_col = make_unique_name("_key", df.columns)
    join_key = struct(*keys).alias(key_col)
    return join_skewed(
        df.select("*", join_key), other.select(join_key).distinct(), [key_col], how
    ).drop(key_col)


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to its group's single summary row. With no keys, the whole table is one group."""
    if keys:
        return join_skewed(df, summary, keys)
    summary_subquery = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_subquery).select(*df.columns, "_summary.*")


def join_as_of(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_date: str,
    reading_date: str,
    tie_break: str,
) -> DataFrame:
    """Left join each event to the latest reading for its key on or before the event date.

    Among readings on the same date, the one with the highest ``tie_break`` is used; that column is not returned. Both
    sides are first aggregated to one row per key and date, so the number of dates bounds each window partition.
    """
    value_cols = [name for name in readings.columns if name not in (*keys, tie_break)]
    dated_readings = readings.withColumn(event_date, col(reading_date))
    event_keys = events.select(*keys, event_date, lit(True).alias("_asked"))
    daily_df = (
        dated_readings.unionByName(event_keys, allowMissingColumns=True)
        .filter(not_null(*keys, event_date))
        .groupBy(*keys, event_date)
        .agg(
            bool_or("_asked").alias("_asked"),
            *[max_by(name, tie_break).alias(name) for name in value_cols],
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(event_date)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reading = when(col(reading_date).isNotNull(), struct(*value_cols))
    latest_readings = (
        daily_df.withColumn(
            "_latest", last(reading, ignorenulls=True).over(running_window)
        )
        .filter("_asked")
        .select(*keys, event_date, "_latest.*")
    )
    return join_skewed(events, latest_readings, [*keys, event_date], "left")


def join_periods(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    event_date: str,
    start: str,
    end: str,
) -> DataFrame:
    """Range join each event to every period with the same key that contains its date, bounds inclusive.

    Joining on key and date bucket spreads hot keys across partitions and avoids comparing an event with distant
    periods. A period is replicated only to buckets where its key has events, so a far-future end date adds
    no cost.
    """

    def to_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / PERIOD_BUCKET_DAYS)

    bucketed_events = events.withColumn("_bucket", to_bucket(event_date))
    buckets = bucketed_events.select(*keys, "_bucket").distinct()
    period_buckets = periods.join(buckets, list(keys)).filter(
        col("_bucket").between(to_bucket(start), to_bucket(end))
    )
    return (
        join_skewed(bucketed_events, period_buckets, [*keys, "_bucket"])
        .filter(col(event_date).between(col(start), col(end)))
        .drop("_bucket")
    )
