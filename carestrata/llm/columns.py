"""Column expressions and Arrow UDF helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    transform,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carestrata.llm.arrays import CHUNK_BYTES, iter_chunk_slices

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null becomes empty) and ``extra_columns``, to avoid column name collisions."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def make_chunked_udf(
    func: Callable[..., Mapping[str, np.ndarray | pa.Array]], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a struct-returning Arrow UDF. Input arrays are chunked by the byte size of the first column."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk_slice] for column in columns))
            for chunk_slice in iter_chunk_slices(columns[0])
        )
        structs = [
            pa.record_batch(result).to_struct_array().cast(arrow_type)
            for result in results
        ]
        return pa.chunked_array(structs, arrow_type).combine_chunks()

    return arrow_udf(apply, schema)


def use_small_batches(spark: SparkSession) -> bool:
    """Limit the session's Arrow batches to a few chunks. Do nothing and return False if a limit is already configured.

    With Spark's default, the JVM and each Python worker retain tens of megabytes of off-heap buffers.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None):
        return False
    spark.conf.set(BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    return True


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``use_small_batches`` within a ``with`` block and restore the setting on exit."""
    conf_changed = use_small_batches(spark)
    try:
        yield
    finally:
        if conf_changed:
            spark.conf.unset(BATCH_BYTES_SETTING)


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition compute-heavy rows with an explicit partition count, so AQE does not coalesce them by data size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
