"""Exact top-k inner-product search using branch and bound over vectors in a columnar layout.

See de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (SIGMOD 2002). Queries and candidates are
hash-partitioned into blocks, and each pair of blocks forms one group of bounded size, so neither side is broadcast.
Within a group, candidates are stored by dimension. Each query accumulates scores a few dimensions at a time, starting
with its largest-magnitude components. By Cauchy-Schwarz, the remaining dimensions add at most the product of the two
residual norms. Candidates whose upper bound is below the k-th best known score are pruned and not read again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from carestrata.llm.arrays import sizes_to_offsets, offsets_to_list_indices, spans
from carestrata.workspace import materialize

_TOLERANCE = 1e-6
"""Pruning bounds are widened by this fraction of the maximum possible score, well above any rounding error."""


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` as a long per component, or null if it is null, non-finite or overflows a long."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x * scale) < 2.0**63, floor(x * scale)),
    )


def top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    queries_per_block: int = 1024,
    candidates_per_block: int = 8192,
    dimension_blocks: int = 4,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
    which is an exact long if both embeddings are integral and a double otherwise. Ties go to the smaller ``vec_id``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored, and empty input
    returns no rows. An integer score that overflows a long raises an error instead of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, num_query_blocks = _assign_blocks(
        queries, numeric_type, queries_per_block, "query_block"
    )
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, numeric_type, candidates_per_block, "candidate_block"
    )

    def group_by_tile(df: DataFrame, other_block_col: str, num_blocks: int):
        replicated = df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, dimension_blocks)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_tile(queries, "candidate_block", num_candidate_blocks)
        .cogroup(group_by_tile(candidates, "query_block", num_query_blocks))
        .applyInArrow(search, f"query_id long, vec_id long, score {numeric_type}")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class VerticalBlock:
    """Candidate vectors in a columnar layout, with one contiguous array per dimension."""

    def __init__(self, vectors: np.ndarray, dimension_blocks: int):
        self.columns = np.ascontiguousarray(vectors.T, np.float64)
        self.masses = np.einsum("ij,ij->j", self.columns, self.columns)
        self.largest_norm = math.sqrt(self.masses.max(initial=0))
        self.step = math.ceil(len(self.columns) / dimension_blocks)

    def survivors(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the candidate indices left after pruning: the top ``k``, all ties, and possibly a few others."""
        dimensions = np.argsort(-np.abs(query))
        weights = query[dimensions]
        tolerance = _TOLERANCE * math.sqrt(query @ query) * self.largest_norm
        active = np.arange(len(self.masses))
        partial_scores = 0.0
        residual_sq_norms = self.masses
        threshold = -math.inf
        for start in range(0, len(dimensions), self.step):
            if len(active) <= k:
                break
            current = slice(start, start + self.step)
            remaining = slice(start + self.step, None)
            values = self._read(dimensions[current], active)
            partial_scores = partial_scores + weights[current] @ values
            residual_sq_norms = residual_sq_norms - np.einsum(
                "ij,ij->j", values, values
            )

            top_k = np.argpartition(partial_scores, -k)[-k:]
            full_scores = partial_scores[top_k] + weights[remaining] @ self._read(
                dimensions[remaining], active[top_k]
            )
            threshold = max(threshold, full_scores.min())
            residual_bounds = np.sqrt(
                np.maximum(residual_sq_norms, 0)
                * (weights[remaining] @ weights[remaining])
            )
            viable = np.flatnonzero(
                partial_scores + residual_bounds >= threshold - tolerance
            )
            # Contiguous column reads are much faster than gathers, so prune only when over half can be dropped.
            if 2 * len(viable) < len(active):
                active = active[viable]
                partial_scores = partial_scores[viable]
                residual_sq_norms = residual_sq_norms[viable]
        return active

    def _read(self, dimensions: np.ndarray, indices: np.ndarray) -> np.ndarray:
        if len(indices) == len(self.masses):
            return self.columns[dimensions]
        return self.columns.take(dimensions[:, None] * len(self.masses) + indices)


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x.cast("double")) < math.inf)


def _assign_blocks(
    df: DataFrame, numeric_type: str, rows_per_block: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash-based block id, along with the number of blocks."""
    valid_df = (
        df.select(
            col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
        )
        .filter(col("vec_id").isNotNull() & forall("embedding", _is_finite))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    valid_df = materialize(valid_df, "vectors")
    num_blocks = max(1, math.ceil(valid_df.count() / rows_per_block))
    return (
        valid_df.withColumn(
            block_col, pmod(xxhash64("vec_id"), num_blocks).cast("int")
        ),
        num_blocks,
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, dimension_blocks: int
) -> pa.Table:
    num_dims = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (queries, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["embedding"], num_dims)
    block = VerticalBlock(vectors, dimension_blocks)
    results = [(ids[:0], ids[:0], vectors[:0, 0])]
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries["embedding"], num_dims)
    ):
        weights = query.astype(np.float64)
        indices = block.survivors(weights, k + 1)
        indices = indices[ids[indices] != query_id]
        scores = np.einsum("ij,j->i", vectors[indices], query)
        if (
            scores.dtype == np.int64
            and (np.abs(vectors[indices] @ weights) >= 2.0**63).any()
        ):
            raise OverflowError(f"A score of query {query_id} does not fit in a long.")
        top_k = np.lexsort((ids[indices], -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), num_dims), values.dtype)
    matrix[offsets_to_list_indices(sizes_to_offsets(sizes)), spans(0, sizes)] = values
    return matrix
