"""Skew-tolerant operations on ordered groups: lag/lead, row positions and linear trends.

A regular window processes each group in one task, which suits the many small (*light*) groups. The few skewed (*heavy*)
groups are detected by sampling and range-partitioned, as in a global sort. A *run* is the rows of one group within one
partition, so it never exceeds a shuffle partition, regardless of how dates and sequence numbers are distributed.
Windows are evaluated within each run, and only per-run summaries are combined. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    first,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nth_value,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from carestrata.feeds import SEQ
from carestrata.functions.exact import (
    as_term,
    shortest_text,
    sum_of_terms,
    term,
    written_dot,
)
from carestrata.workspace import materialize

MAX_HEAVY_GROUPS = 10_000
"""Maximum number of heavy groups to track individually. Above this, all groups are treated as heavy."""

_HEAVY_GROUP_SAMPLE_SIZE = 50

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Ordering:
    """Grouping keys and a total order within each group.

    Attributes:
        keys: the grouping columns.
        by: the leading sort columns, typically a date.
        serial: a unique column used as the final tiebreaker.
        heavy_rows: the approximate row count at which a group is considered heavy. If 0, all groups are heavy.
        sample_by: a unique column to sample on instead of ``serial``. Sampling on the deduplication key lets Spark
            push the filter down to the scan, ahead of the deduplication shuffle.
    """

    keys: Sequence[str]
    by: Sequence[str] = ()
    serial: str = SEQ
    heavy_rows: int = 10_000
    sample_by: str | None = None

    def by_weight(
        self, rows: DataFrame, light_fn: _Transform, heavy_fn: _Transform
    ) -> DataFrame:
        """Apply ``light_fn`` to the light groups and ``heavy_fn`` to the heavy groups, and union the results."""
        if not self.heavy_rows:
            return heavy_fn(rows)
        key_hash = xxhash64(*self.keys)
        stride = max(self.heavy_rows // _HEAVY_GROUP_SAMPLE_SIZE, 1)
        sample_counts = (
            rows.filter(xxhash64(self.sample_by or self.serial) % stride == 0)
            .groupBy(key_hash)
            .count()
        )
        hot_keys = sample_counts.filter(col("count") * stride >= self.heavy_rows).take(
            MAX_HEAVY_GROUPS + 1
        )
        if len(hot_keys) > MAX_HEAVY_GROUPS:
            return heavy_fn(rows)
        is_hot = key_hash.isin([hash_value for hash_value, _ in hot_keys])
        return (
            light_fn(rows.filter(~is_hot)).unionByName(heavy_fn(rows.filter(is_hot)))
            if hot_keys
            else light_fn(rows)
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and add the partition id as ``_run``, which ascends within each group.

        The key hash is the first sort column, because integers are the fastest to compare.
        """
        hashed = rows.withColumn("_group", F.hash(*self.keys))
        partitioned = hashed.repartitionByRange(
            "_group", *self.keys, *self.by, self.serial
        )
        return partitioned.withColumn("_run", spark_partition_id())

    def within_run(self) -> WindowSpec:
        return Window.partitionBy("_group", *self.keys, "_run").orderBy(
            *self.by, self.serial
        )


def with_sequence(
    rows: DataFrame, ordering: Ordering, carry: Sequence[str]
) -> DataFrame:
    """Add each row's position and its lag, lead and first values within its group.

    Adds a 0-based ``position`` and the structs ``previous``, ``next`` and ``first``, which hold the
    ``carry`` columns of those rows; ``previous`` and ``next`` are null at the group boundaries. Heavy groups
    are materialized once, so pass only the columns that are needed.
    """

    def sequence_light_groups(light_df: DataFrame) -> DataFrame:
        row = struct(*carry)
        window = Window.partitionBy(F.hash(*ordering.keys), *ordering.keys).orderBy(
            *ordering.by, ordering.serial
        )
        window_exprs = {
            "previous": lag(row),
            "next": lead(row),
            "first": nth_value(row, 1),
        }
        window_cols = {name: expr.over(window) for name, expr in window_exprs.items()}
        return light_df.withColumns(
            {"position": row_number().over(window).cast("long") - 1, **window_cols}
        )

    return ordering.by_weight(
        rows,
        sequence_light_groups,
        lambda df: _sequence_across_runs(df, ordering, carry),
    )


def _sequence_across_runs(
    rows: DataFrame, ordering: Ordering, carry: Sequence[str]
) -> DataFrame:
    row = struct(*carry)
    run_window = ordering.within_run()
    rank = col("_rank")
    window_exprs = {
        "_rank": row_number(),
        "previous": lag(row),
        "next": lead(row),
        "first": nth_value(row, 1),
    }
    runs_df = ordering.cut(rows).withColumns(
        {name: expr.over(run_window) for name, expr in window_exprs.items()}
    )
    runs_df = materialize(runs_df, "runs").withColumn(
        "_group", struct("_group", *ordering.keys)
    )

    # Only a partition's first and last groups can span partitions, so each partition needs at most two boundary rows.
    run_summary = struct("_group", rank, "first", row.alias("last"))
    group_window = Window.partitionBy("_group").orderBy("_run")
    boundary_values = struct(
        (F.sum(rank).over(group_window) - rank).alias("before"),
        lag("last").over(group_window).alias("previous"),
        lead("first").over(group_window).alias("next"),
        first("first").over(group_window).alias("first"),
    )
    boundaries = (
        runs_df.filter(isnull("next"))
        .groupBy("_run")
        .agg(
            array_distinct(array(F.min(run_summary), F.max(run_summary))).alias(
                "outermost"
            )
        )
        .select("_run", inline("outermost"))
        .select("_group", "_run", boundary_values.alias("_seam"))
    )
    return runs_df.join(broadcast(boundaries), ["_group", "_run"], "left").select(
        *rows.columns,
        (zeroifnull("_seam.before") + rank - 1).alias("position"),
        coalesce("previous", "_seam.previous").alias("previous"),
        coalesce("next", "_seam.next").alias("next"),
        coalesce("_seam.first", "first").alias("first"),
    )


def linear_trend(rows: DataFrame, ordering: Ordering, value: str) -> DataFrame:
    """Fit a least-squares line to each group's values against their positions 0 to n - 1.

    Returns the keys, ``n``, ``first_value``, ``last_value`` and ``slope``, which is null for a single row or if a
    value is infinite. The slope is ``6 * sum((2x - n + 1) * y) / (n^3 - n)``. Its sign is exact for the decimal
    representation of the values, so a series such as 5.3, 7.9, 5.3 has a slope of exactly 0 at any magnitude.
    """
    transforms = [
        partial(fn, ordering=ordering, value=value)
        for fn in (_trend_from_arrays, _trend_across_runs)
    ]
    return ordering.by_weight(rows, *transforms)


def _trend_from_arrays(rows: DataFrame, ordering: Ordering, value: str) -> DataFrame:
    """Fit the trend in doubles, falling back to an exact decimal sum if rounding may affect its first 9 digits."""
    ordered_values = sort_array(
        collect_list(struct(*ordering.by, ordering.serial, value))
    )[value]
    weights_sql = "sequence(1L - size(_values), size(_values) - 1L, 2L)"
    n = size("_values")
    products_sql = f"zip_with({weights_sql}, _values, (factor, y) -> factor * y)"
    merge_sql = "(so_far, product) -> struct(so_far.total + product AS total, so_far.scale + abs(product) AS scale)"
    finish_sql = "sums -> IF(abs(sums.total) > sums.scale * size(_values) * 1e-7D + 1e-290D, sums.total, NULL)"
    approx_moment = F.expr(
        f"aggregate({products_sql}, struct(0D AS total, 0D AS scale), {merge_sql}, {finish_sql})"
    )
    moment = coalesce(approx_moment, written_dot(F.expr(weights_sql), col("_values")))
    return (
        rows.repartition(*ordering.keys)
        .groupBy(*ordering.keys)
        .agg(ordered_values.alias("_values"))
        .select(
            *ordering.keys,
            n.cast("long").alias("n"),
            element_at("_values", 1).alias("first_value"),
            element_at("_values", -1).alias("last_value"),
            when(n > 1, moment / ((F.pow(n, 3) - n) / 6)).alias("slope"),
        )
    )


def _trend_across_runs(rows: DataFrame, ordering: Ordering, value: str) -> DataFrame:
    keys = list(ordering.keys)
    rank = col("_rank")
    digits = col("_term.digits")
    partials = (
        ordering.cut(rows.select(*keys, *ordering.by, ordering.serial, value))
        .withColumn("_rank", row_number().over(ordering.within_run()))
        .withColumn("_text", shortest_text(col(value)))
        .withColumn("_term", as_term(col("_text"), lit(1)))
        .groupBy("_group", *keys, "_run", col("_term.exponent").alias("_exponent"))
        .agg(
            count("*").alias("_rows"),
            F.min(rank).alias("_from"),
            F.max(rank).alias("_to"),
            min_by(value, rank).alias("_first"),
            max_by(value, rank).alias("_last"),
            F.sum(digits).alias("_sum"),
            F.sum(rank * digits).alias("_moment"),
        )
    )

    group_window = Window.partitionBy(*keys).orderBy("_run")
    offset = zeroifnull(
        F.sum("_rows").over(group_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    group_size = F.sum("_rows").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    moment = 2 * col("_moment") + (2 * offset - group_size - 1) * col("_sum")
    by_exponent = (
        partials.withColumns(
            {
                "_moment": moment,
                "_from": offset + col("_from"),
                "_to": offset + col("_to"),
            }
        )
        .groupBy(*keys, "_exponent", isnull("_sum"))
        .agg(
            F.sum("_rows").alias("_rows"),
            F.min("_from").alias("_from"),
            F.max("_to").alias("_to"),
            min_by("_first", "_from").alias("_first"),
            max_by("_last", "_to").alias("_last"),
            F.sum("_moment").alias("_moment"),
        )
    )
    # The collected list is bounded, because doubles have only a few hundred distinct exponents.
    n = F.sum("_rows")
    terms = collect_list(term(col("_exponent"), col("_moment")))
    return by_exponent.groupBy(*keys).agg(
        n.alias("n"),
        min_by("_first", "_from").alias("first_value"),
        max_by("_last", "_to").alias("last_value"),
        try_divide(sum_of_terms(terms), (F.pow(n, 3) - n) / 6).alias("slope"),
    )
