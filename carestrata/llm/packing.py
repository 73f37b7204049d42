"""Pack documents into training sequences by concatenating their token ids and splitting at fixed offsets.

The first pass materializes each document's token ids with its offset within its partition. Prefix sums of the partition
totals then give every token a global offset, and the second pass splits the token stream with built-in functions. Token
ids are never shuffled. Both passes rely on the materialized table, so task retries cannot shift an offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
)

from carestrata.llm.arrays import rechunk_batches, to_binary
from carestrata.llm.columns import small_batches, select_texts
from carestrata.llm.subwords import SubwordTokenizer
from carestrata.workspace import materialize, small_table

TOKEN_ID_DTYPE = np.dtype("<u4")
"""Binary encoding of the token ids in the ``ids`` columns."""


def pack_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    *,
    end_id: int,
    sequence_length: int = 4096,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per document segment.

    Each document is terminated by ``end_id``. Returns ``doc_id``, ``start`` (token offset within the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` (within the sequence) and ``ids``. Every
    sequence except the last is full. Documents are packed in input partition and row order.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed. Duplicate rows and
    rows with null ids are packed normally. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs room for at least one id.")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for chunk in rechunk_batches(batches, "text"):
            ids, offsets = tokenizer.encode(chunk["text"], end_id)
            position_cols = {
                "doc_id": chunk["doc_id"],
                "task": np.full(len(chunk), partition_id),
                "before": token_count + offsets[:-1],
            }
            yield pa.record_batch(
                position_cols
                | {
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary(ids.astype(TOKEN_ID_DTYPE), offsets),
                }
            )
            token_count += len(ids)

    encoded = select_texts(docs).mapInArrow(
        encode_partition,
        "doc_id long, task long, before long, doc_tokens long, ids binary",
    )
    with small_batches(docs.sparkSession):
        encoded = materialize(encoded, "token-ids")

    # Safe to collect: there is one row per task, and the driver has already had to track every task.
    partition_totals = sorted(encoded.groupBy("task").sum("doc_tokens").collect())
    offset_rows = zip(
        (partition_id for partition_id, _ in partition_totals),
        accumulate((total for _, total in partition_totals), initial=0),
    )
    partition_offsets = broadcast(
        small_table(docs.sparkSession, "task long, task_start long", offset_rows)
    )

    doc_start = col("first")
    length = lit(sequence_length)
    sequence_start = col("sequence_id") * sequence_length
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        call_function("div", doc_start, length),
        call_function("div", doc_end - 1, length),
    )
    segment_start = greatest(doc_start, sequence_start)
    segment_end = least(doc_end, sequence_start + length)
    offset_in_doc = segment_start - doc_start
    segment_length = segment_end - segment_start
    return (
        encoded.join(partition_offsets, "task")
        .withColumn("first", col("task_start") + col("before"))
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            segment_length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            col("ids")
            .substr(
                offset_in_doc * TOKEN_ID_DTYPE.itemsize + 1,
                segment_length * TOKEN_ID_DTYPE.itemsize,
            )
            .alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, *, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Aggregate segments into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    Sequences are padded to ``sequence_length`` unless their token count is a power of two, which already batches well.
    """
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    segment = struct(
        "offset", struct("doc_id", "start", "offset", "length").alias("boundary"), "ids"
    )
    padding = repeat(
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length.cast("int")
    )
    ids = aggregate(col("pieces")["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(segment)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            concat(ids, unhex(padding)).alias("ids"),
            col("pieces")["boundary"].alias("boundaries"),
        )
    )
