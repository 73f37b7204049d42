"""Split oversized buckets of near-duplicate candidates by their rare shingles, without losing any matching pair.

Pages that share a template and boilerplate land in the same buckets, although few of them are duplicates. With shingles
ordered globally, rarest first, the first shingle shared by two matching sets appears early in both, because every
shingle before it lowers their similarity. These are the prefix and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (WWW 2008). Each prefix shingle therefore gets its own sub-bucket. A
sub-bucket that is still oversized is split by the second shared shingle, and so on. Shingles that occur in exactly the
same sets are grouped into one *passage*.

A bucket is split only if that halves its cost, so splitting terminates and never increases the total work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from carestrata.operators.joins import join_skewed
from carestrata.operators.reshape import union_all
from carestrata.workspace import materialize

_BUCKET_MEMBER_COST = 16
"""Approximate cost, in comparisons, of assigning a set to one additional bucket."""
_SIGN_BIT = -(1 << 63)
_SET_COLUMNS = ("set_key", "doc_id", "label", "n_shingles")
_ROUTE_KEY = ["route", "set_key"]
"""``route`` identifies the sequence of passages that assigned a set to its bucket. Input buckets share the empty route."""


def compute_bucket_loads(members: DataFrame) -> DataFrame:
    """Return each ``bucket``'s load as ``mates``: the mean number of comparisons per member against another ``label``."""
    row_count = col("rows")
    label_counts = members.groupBy("bucket", "label").agg(
        count("*").cast("double").alias("rows")
    )
    return label_counts.groupBy("bucket").agg(
        (F.sum(row_count) - F.sum(row_count * row_count) / F.sum(row_count)).alias(
            "mates"
        )
    )


def split_buckets(
    members: DataFrame, shingles: DataFrame, threshold_pct: int, max_load: int
) -> DataFrame:
    """Return new ``bucket`` and ``doc_id`` rows that keep each bucket's matching pairs with different labels together.

    A bucket that is not worth splitting keeps its id and only loses members that cannot have a match. New buckets have
    negative ids.

    Args:
        members: bucket assignments, with columns ``bucket`` and ``doc_id``.
        shingles: one row per ``shingle`` of each member's set, with ``set_key``, ``doc_id``, ``label`` and
            ``n_shingles``.
        threshold_pct: minimum Jaccard similarity of matching sets, as a percentage.
        max_load: mean number of comparisons per member above which a new bucket is split again.
    """
    passages = materialize(_passages(shingles), "set-passages")
    initial_state = dict.fromkeys(("route", "matched", "reached"), lit(0).cast("long"))
    pending = members.join(
        passages.filter("weight = 0").select(*_SET_COLUMNS), "doc_id"
    ).withColumns(initial_state)
    completed = []
    while True:
        sub_buckets = materialize(
            _assign_sub_buckets(pending, passages, threshold_pct), "bucket-parts"
        )
        candidates = pending.join(
            sub_buckets.groupBy(*_ROUTE_KEY).agg(
                F.sum(col("mates") + _BUCKET_MEMBER_COST).alias("cost")
            ),
            _ROUTE_KEY,
        )
        costs = (
            candidates.groupBy("bucket")
            .agg(avg("cost").alias("cost"))
            .join(compute_bucket_loads(candidates), "bucket")
        )
        split_flags = costs.select(
            "bucket",
            (2 * col("cost") <= col("mates") + _BUCKET_MEMBER_COST).alias("is_split"),
        )
        candidates = materialize(
            join_skewed(candidates, split_flags, ["bucket"]), "bucket-choices"
        )

        reassigned = sub_buckets.join(candidates.filter("is_split"), _ROUTE_KEY, "semi")
        completed += [
            candidates.filter("NOT is_split"),
            reassigned.filter(col("mates") <= max_load),
        ]
        pending = (
            reassigned.filter(col("mates") > max_load)
            .withColumn("route", col("bucket"))
            .drop("mates")
        )
        if pending.isEmpty():
            return union_all(
                df.select("bucket", "doc_id") for df in completed
            ).distinct()


def _passages(shingles: DataFrame) -> DataFrame:
    """Return each set's passages, with their shingle count (``weight``) and shingle offset in the set (``before``).

    Shingles that occur under only one label cannot contribute to a cross-label overlap, so they sort first and get no
    row. Every set ends with the same zero-weight sentinel passage, which groups sets that share nothing beyond their
    route.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor("set_key").alias("passage"),
        (F.min("label") < F.max("label")).alias("is_common"),
    )
    frequency_window = Window.partitionBy("set_key").orderBy(desc("holders"), "passage")
    weighted_passages = (
        join_skewed(shingles, shingle_stats.filter("is_common"), ["shingle"])
        .groupBy(*_SET_COLUMNS, "holders", "passage")
        .agg(count("*").alias("weight"))
        .withColumn(
            "before", col("n_shingles") - F.sum("weight").over(frequency_window)
        )
    )
    passage = struct("passage", "weight", "before")
    zero = lit(0).cast("long")
    sentinel = struct(
        zero.alias("passage"), zero.alias("weight"), col("n_shingles").alias("before")
    )
    is_last = col("before") + col("weight") == col("n_shingles")
    return weighted_passages.select(
        *_SET_COLUMNS,
        inline(when(is_last, array(passage, sentinel)).otherwise(array(passage))),
    )


def _assign_sub_buckets(
    pending: DataFrame, passages: DataFrame, threshold_pct: int
) -> DataFrame:
    """Assign each set to a sub-bucket for every passage that could be the next one it shares with a matching set."""
    skipped = col("skipped")

    def can_meet_threshold(other_skipped: Column) -> Column:
        return threshold_pct * (skipped + other_skipped) <= (100 - threshold_pct) * (
            col("n_shingles") - skipped
        )

    assignments = (
        join_skewed(
            pending.select(*_ROUTE_KEY, "matched", "reached").distinct(),
            passages,
            ["set_key"],
        )
        .withColumn("skipped", col("before") - col("matched"))
        .filter((col("before") >= col("reached")) & can_meet_threshold(lit(0)))
        .select(
            *_SET_COLUMNS,
            "route",
            "skipped",
            xxhash64("route", "passage").bitwiseOR(_SIGN_BIT).alias("bucket"),
            (col("matched") + col("weight")).alias("matched"),
            (col("before") + col("weight")).alias("reached"),
        )
    )
    min_skipped = assignments.groupBy("bucket").agg(F.min("skipped").alias("fewest"))
    assignments = (
        join_skewed(assignments, min_skipped, ["bucket"])
        .filter(can_meet_threshold(col("fewest")))
        .drop("skipped", "fewest")
    )
    assignments = materialize(assignments, "bucket-steps")
    return join_skewed(
        assignments, compute_bucket_loads(assignments).filter("mates > 0"), ["bucket"]
    )
