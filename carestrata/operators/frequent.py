"""Find the heavy hitters of a column without shuffling its distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when

from carestrata.functions.nulls import not_null
from carestrata.operators.reshape import unpivot_expressions, union_all


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values in string ``columns`` that make up at least ``min_share`` of their column's non-null values.

    Returns ``column_name``, ``value``, ``column_total`` and ``value_count``. The first pass builds a Misra-Gries
    summary of ``2 / min_share`` candidates per column, which has no false negatives and bounds the broadcast
    size. The second pass counts each candidate, and groups all other values together to get the column total.
    """
    candidates = union_all(
        df.select(col(name).alias("value"))
        .filter(not_null("value"))
        .freqItems(["value"], min_share / 2)
        .select(
            lit(name).alias("column_name"), explode("value_freqItems").alias("value")
        )
        for name in columns
    ).withColumn("is_candidate", lit(True))
    return (
        df.select(
            unpivot_expressions(
                {name: col(name) for name in columns}, "column_name", "value"
            )
        )
        .filter(not_null("value"))
        .join(broadcast(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", when(col("is_candidate"), col("value")).alias("value"))
        .agg(count("*").alias("value_count"))
        .withColumn(
            "column_total", F.sum("value_count").over(Window.partitionBy("column_name"))
        )
        .filter(
            col("value").isNotNull()
            & (col("value_count") / col("column_total") >= min_share)
        )
        .select("column_name", "value", "column_total", "value_count")
    )
