"""Deterministic deduplication. Null is treated as a regular key value.

Spark optimizes the ``row_number`` filter used here into a window group limit on both sides of the shuffle, so each map
task emits at most one row per key regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, struct

from carestrata.functions.quoting import make_unique_name
from carestrata.operators.sieve import BloomFilter


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``."""
    # Leading with the hash gives a selective sort prefix, unlike ids that all start with the same characters.
    return _first_row_per_window(
        df, Window.partitionBy(F.hash(*keys), *keys).orderBy(*order_by)
    )


def deduplicate_wide_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    observed: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate wide rows with few duplicates, using a Bloom filter so unique keys can skip the sort and shuffle.

    The keys are scanned once and the full rows twice, so ``df`` should be materialized. ``observed`` is the same
    DataFrame with an ``Observation`` attached, which sees each row once.
    """
    duplicate_keys = BloomFilter.of_repeated_keys(df, keys)
    unique_df = duplicate_keys.misses(df if observed is None else observed, keys)
    return unique_df.union(deduplicate(duplicate_keys.hits(df, keys), keys, order_by))


def deduplicate_selection(
    selected_df: DataFrame, full_df: DataFrame, key: str, seq_col: str
) -> DataFrame:
    """Keep the rows of ``selected_df`` that have the lowest ``seq_col`` for their key across all of ``full_df``.

    A filter cannot be pushed down below ``deduplicate``, because a filtered-out row may still be the first for its key.
    Here ``full_df`` supplies only keys and sequence numbers, and only the selected rows are shuffled at full width.
    Both sides are already partitioned by key, so the join needs no extra shuffle.
    """
    null_safe_key = struct(key).alias("_key")
    duplicate_keys = (
        full_df.groupBy(null_safe_key)
        .agg(F.min(seq_col).alias("_first"), count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    return (
        _first_row_per_window(
            selected_df.select("*", null_safe_key),
            Window.partitionBy("_key").orderBy(seq_col),
        )
        .join(duplicate_keys, "_key", "left")
        .filter(f"_first IS NULL OR _first = {seq_col}")
        .drop(*duplicate_keys.columns)
    )


def _first_row_per_window(df: DataFrame, window: WindowSpec) -> DataFrame:
    rank_col = make_unique_name("_rank", df.columns)
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )
