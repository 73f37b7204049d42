"""Date interval operators: episodes, overlaps and concurrency.

All windows run over one row per key and date, so the size of a window partition is bounded by the number of distinct
dates regardless of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    inline,
    lead,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from carestrata.operators.joins import join_skewed

_OPEN_END_DAY = 2**31 - 1


def number_episodes(
    periods: DataFrame, keys: Sequence[str], start: str, end: str, max_step: int
) -> DataFrame:
    """Sessionize periods by adding a 1-based ``episode_no``. Expects one row per key and start date.

    A period begins a new episode when it starts more than ``max_step`` days after all earlier periods have ended.
    ``days_since_episode`` holds that gap on the first row of every episode after the first.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    gap_days = datediff(
        start, F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    gap_count = count("days_since_episode").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_gaps = periods.withColumn(
        "days_since_episode", when(gap_days > max_step, gap_days)
    )
    return with_gaps.withColumn("episode_no", (gap_count + 1).cast("int"))


def count_overlaps(
    periods: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add ``overlap_count``, the number of other periods with the same key that overlap each period.

    Two periods overlap if each starts before the other ends. A null end is open-ended. To avoid a pairwise self-join,
    the count is the number of periods started before this one's end minus the number ended by its start.
    """
    intervals = periods.withColumns(
        {
            "_start": unix_date(start),
            "_end": coalesce(unix_date(end), lit(_OPEN_END_DAY)),
        }
    )
    is_zero_length = col("_start") == col("_end")
    is_start = col("_edge") == 0
    window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_counts = (
        intervals.select(
            *keys,
            "_start",
            "_end",
            posexplode(array("_start", "_end")).alias("_edge", "_day"),
        )
        .groupBy(*keys, "_day")
        .agg(
            count_if(is_start).alias("_starts"),
            count_if(~is_start).alias("_ends"),
            count_if(is_start & is_zero_length).alias("_instants"),
        )
        .withColumns(
            {
                "_begun": F.sum("_starts").over(window) - col("_starts"),
                "_over": F.sum("_ends").over(window),
            }
        )
    )
    counts_at_start = daily_counts.select(
        *keys, col("_day").alias("_start"), "_over", "_instants"
    )
    counts_at_end = daily_counts.select(*keys, col("_day").alias("_end"), "_begun")
    joined = join_skewed(
        join_skewed(intervals, counts_at_start, [*keys, "_start"]),
        counts_at_end,
        [*keys, "_end"],
    )

    # A period of positive length counts itself. A zero-length one subtracts same-day zero-length ones it never counted.
    correction = when(is_zero_length, col("_instants")).otherwise(-1)
    return joined.select(
        *periods.columns,
        (col("_begun") - col("_over") + correction).alias("overlap_count"),
    )


def concurrency_steps(
    periods: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count concurrent periods per key over time, with both bounds inclusive.

    Returns one row per key and ``day`` on which the count may change: ``running`` periods are active for the next
    ``days`` days. Gaps with no active period are omitted.
    """
    deltas = array(
        struct(unix_date(start).alias("_day"), lit(1).alias("_change")),
        struct((unix_date(end) + 1).alias("_day"), lit(-1).alias("_change")),
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    return (
        periods.select(*keys, inline(deltas))
        .groupBy(*keys, "_day")
        .agg(F.sum("_change").alias("_change"))
        .select(
            *keys,
            date_from_unix_date("_day").alias("day"),
            F.sum("_change")
            .over(window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("running"),
            (lead("_day").over(window) - col("_day")).alias("days"),
        )
        .filter(col("running") > 0)
    )
