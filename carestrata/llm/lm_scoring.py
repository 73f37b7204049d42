"""Train a self-attention language model on a corpus, and score every text with it and with a unigram baseline.

Training uses every window, without sampling. Texts are hash-partitioned into *shards* of a target size, and training
runs in *phases*. In each phase, *trainers* update local model replicas on new shards, and Spark then averages the
updated parameter rows. The result is therefore independent of the corpus's file layout and partitioning. Only the
model, whose size is fixed by the vocabulary, is carried between phases, and failed tasks are retried.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from carestrata.llm.arrays import rechunk_batches, from_binary, to_binary
from carestrata.llm.attention import AttentionModel, ModelShape
from carestrata.llm.columns import make_chunked_udf, small_batches, select_texts
from carestrata.llm.subwords import SubwordTokenizer
from carestrata.llm.word_counts import (
    LOOKUP_SCHEMA,
    SMOOTHING,
    FrequentWords,
    WordCounts,
)
from carestrata.llm.words import LOWER_CASE, Lexicon
from carestrata.workspace import materialize

_ENCODED_SCHEMA = (
    f"doc_id long, held_out boolean, draw int, ids binary, {LOOKUP_SCHEMA}"
)
_UPDATE_SCHEMA = "table string, row long, tokens double, vector array<float>"
_SHUFFLED_BYTES = 4 << 20
"""Shuffle buffer size in bytes of token ids. A task trains on each buffer's windows in random order."""


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    Attributes:
        shard_ids: approximate number of tokens a trainer processes before the replicas are averaged.
        growth: approximate factor by which each phase multiplies the cumulative shard count, starting from one shard.
            Early phases are small because replicas diverge fastest at the start.
        max_trainers: maximum trainers per phase. A phase with more shards assigns several to each trainer.
        smallest_batch, largest_batch, batch_growth: the batch size is ``batch_growth`` times the number of tokens the
            replica has seen, clipped to these bounds. Early steps are thus frequent, and later ones precise and cheap.
    """

    epochs: int = 1
    shard_ids: int = 1 << 22
    growth: int = 4
    max_trainers: int = 1 << 13
    learning_rate: float = 0.2
    smallest_batch: int = 1 << 9
    largest_batch: int = 1 << 16
    batch_growth: float = 1 / 32


def score_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    held_out: Column,
    *,
    shape: ModelShape = ModelShape(),
    schedule: TrainingSchedule = TrainingSchedule(),
    max_head_words: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, and score all rows.

    Returns ``doc_id``, ``held_out`` and ``score``, the model's log10 probability of the text's ``n_subwords`` tokens,
    including the end-of-sequence (EOS) token. The baseline uses words, with A-Z lower-cased, plus one EOS token:
    ``n_tokens`` in total, of which ``n_known`` occur among the ``train_tokens`` training tokens. ``base_score`` is
    their log10 probability with add-half smoothing.

    A null or empty text consists of only the EOS token, and texts are never truncated. Duplicate rows and null ids are
    trained on and scored like any others. With no training data, all tokens are about equally likely. Other columns
    are ignored, and empty input returns no rows.

    Args:
        max_head_words: maximum number of word counts sent to the tasks. Does not affect the results.
    """
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    with small_batches(docs.sparkSession):
        word_counts = WordCounts(texts.filter("NOT held_out"), max_head_words)
        encoded_df = materialize(
            _encode_texts(texts, tokenizer, word_counts.head), "subword-ids"
        )
        train_df = encoded_df.filter("NOT held_out")
        scored_df = materialize(
            _score_encoded(
                encoded_df, train_model(train_df, tokenizer.size, shape, schedule)
            ),
            "model-scores",
        )
    eos_count = train_df.count()
    train_tokens = word_counts.total + eos_count
    vocab_size = word_counts.distinct + (eos_count > 0)
    n_tokens = col("n_words") + 1
    log_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    baseline_score = (
        col("log_counts") + math.log10(eos_count + SMOOTHING) - n_tokens * log_total
    )
    return scored_df.join(word_counts.complete(encoded_df, "row"), "row").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(eos_count > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        baseline_score.alias("base_score"),
        "model.*",
    )


def train_model(
    encoded_df: DataFrame, end_id: int, shape: ModelShape, schedule: TrainingSchedule
) -> AttentionModel:
    """Train a model on rows of token ``ids``, sharded by the random integer column ``draw``."""
    token_counts = _count_token_ids(encoded_df, end_id)
    model = AttentionModel(token_counts, shape)
    tokens_seen = 0.0
    n_shards = math.ceil(token_counts.sum() / schedule.shard_ids)
    shard_id = pmod("draw", n_shards)
    for _ in range(schedule.epochs):
        start_shard = 0
        while start_shard < n_shards:
            end_shard = min(schedule.growth * start_shard + 1, n_shards)
            n_trainers = min(end_shard - start_shard, schedule.max_trainers)
            phase_df = encoded_df.filter(
                shard_id.between(start_shard, end_shard - 1)
            ).repartitionById(n_trainers, shard_id)
            tokens_seen += _train_phase(
                phase_df.sortWithinPartitions("draw", "ids").select("ids"),
                model,
                schedule,
                tokens_seen,
            )
            start_shard = end_shard
    return model


def _encode_texts(
    texts: DataFrame, tokenizer: SubwordTokenizer, frequent_words: FrequentWords
) -> DataFrame:
    """Encode texts as ``_ENCODED_SCHEMA`` rows with a surrogate ``row`` key, as ``doc_id`` may be null or duplicated."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text"):
            lexicon = Lexicon(chunk["text"], LOWER_CASE)
            token_ids, offsets = tokenizer.encode(
                chunk["text"], tokenizer.size, lexicon
            )
            columns = {name: chunk[name] for name in ("doc_id", "held_out", "draw")}
            columns["ids"] = to_binary(
                token_ids.astype(_token_id_dtype(tokenizer.size)), offsets
            )
            yield pa.record_batch(columns | frequent_words.look_up(lexicon))

    encoded_df = texts.withColumn("draw", F.hash("doc_id", "text")).mapInArrow(
        encode_partition, _ENCODED_SCHEMA
    )
    return encoded_df.withColumn("row", monotonically_increasing_id())


def _score_encoded(encoded_df: DataFrame, model: AttentionModel) -> DataFrame:
    def score_batch(token_ids: pa.Array) -> dict[str, np.ndarray]:
        token_ids, offsets = from_binary(token_ids, _token_id_dtype(model.end_id))
        return {
            "score": model.log10_probabilities(token_ids, offsets),
            "n_subwords": np.diff(offsets),
        }

    model_scores = make_chunked_udf(score_batch, "score double, n_subwords long")("ids")
    return encoded_df.select("row", "doc_id", "held_out", model_scores.alias("model"))


def _token_id_dtype(end_id: int) -> np.dtype:
    return np.min_scalar_type(end_id)


def _count_token_ids(encoded_df: DataFrame, end_id: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for chunk in rechunk_batches(batches, "ids"):
            counts += np.bincount(
                from_binary(chunk["ids"], _token_id_dtype(end_id))[0],
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        encoded_df.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in totals), end_id + 1)


def _train_phase(
    phase_df: DataFrame,
    model: AttentionModel,
    schedule: TrainingSchedule,
    tokens_seen: float,
) -> float:
    """Train one replica per partition and update ``model`` in place.

    Each parameter row becomes its token-weighted mean over the replicas that updated it. Returns the largest number
    of tokens processed by a single trainer.
    """

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = copy.copy(model)
        rng = np.random.default_rng(int(tokens_seen))
        n_tokens = 0
        replica.tables, replica.squares = copy.deepcopy((model.tables, model.squares))
        for chunk in rechunk_batches(batches, "ids", _SHUFFLED_BYTES):
            inputs, targets, _ = replica.windows(
                *from_binary(chunk["ids"], _token_id_dtype(replica.end_id))
            )
            remaining_indices = rng.permutation(len(inputs))
            while len(remaining_indices):
                batch_size = np.clip(
                    (tokens_seen + n_tokens) * schedule.batch_growth,
                    schedule.smallest_batch,
                    schedule.largest_batch,
                )
                batch_indices, remaining_indices = np.split(
                    remaining_indices, [math.ceil(batch_size / replica.shape.stride)]
                )
                replica.learn(
                    inputs[batch_indices],
                    targets[batch_indices],
                    schedule.learning_rate,
                )
                n_tokens += len(batch_indices) * replica.shape.stride
        for name, table in replica.tables.items():
            row_indices = np.flatnonzero(replica.squares[name] != model.squares[name])
            vectors = np.column_stack(
                [replica.squares[name][row_indices], table[row_indices]]
            )
            arrow_vectors = pa.FixedSizeListArray.from_arrays(
                vectors.ravel(), vectors.shape[1]
            ).cast(pa.list_(pa.float32()))
            columns = [
                pa.repeat(name, len(row_indices)),
                row_indices,
                np.full(len(row_indices), float(n_tokens)),
                arrow_vectors,
            ]
            yield pa.record_batch(columns, ["table", "row", "tokens", "vector"])

    max_width = 1 + max(table.shape[1] for table in model.tables.values())
    weighted_means_sql = ", ".join(
        f"float(sum(get(vector, {i}) * tokens) / sum(tokens))" for i in range(max_width)
    )
    updates = (
        phase_df.mapInArrow(train_replica, _UPDATE_SCHEMA)
        .groupBy("table", "row")
        .agg(
            expr(f"array_compact(array({weighted_means_sql}))").alias("vector"),
            F.max("tokens").alias("tokens"),
        )
        .toArrow()
    )
    for name, table in model.tables.items():
        table_updates = updates.filter(updates["table"].to_numpy() == name)
        vectors = (
            table_updates["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table_updates), 1 + table.shape[1])
        )
        row_indices = table_updates["row"].to_numpy()
        model.squares[name][row_indices], table[row_indices] = (
            vectors[:, 0],
            vectors[:, 1:],
        )
    return updates["tokens"].to_numpy().max(initial=0)
