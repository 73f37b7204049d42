"""Test branch-and-bound vector search against brute-force scoring of all pairs."""

import math
from operator import mul

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from carestrata.llm import jobs
from carestrata.llm.vector_search import VerticalBlock, quantise, top_k_neighbours
from tests.llm.corpus import query_duckdb, with_conflicting_columns
from tests.support import assert_same_rows, evaluate_expression, table


def vectors(spark, rows, element_type="long"):
    return with_conflicting_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize(
    "kind, scale", [("long", 1), ("long", 10**8 + 1), ("double", None)]
)
def test_multi_block_search_with_ties_matches_brute_force(spark, kind, scale):
    rng = np.random.default_rng(0)
    matrix = (
        rng.integers(-2, 3, (600, 11)) * scale if scale else rng.normal(size=(600, 11))
    )
    rows = list(enumerate(matrix.tolist(), -100))
    actual = top_k_neighbours(
        vectors(spark, rows[::20], kind),
        vectors(spark, rows, kind),
        7,
        queries_per_block=8,
        candidates_per_block=150,
    )
    assert_same_rows(actual, brute_force_top_k(rows[::20], rows, 7))


def test_bounds_prune_most_candidates_but_retain_top_k():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 64)) * rng.lognormal(size=(4000, 1))
    block = VerticalBlock(matrix, 4)
    for query in rng.normal(size=(30, 64)):
        candidates = block.survivors(query, 10)
        assert len(candidates) <= 20 and set(np.argsort(matrix @ query)[-10:]) <= set(
            candidates
        )


def test_handles_edge_case_rows_and_empty_tables(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [0, 0, 9]),
        (5, [-1, -1]),
    ]
    df = vectors(
        spark,
        [*valid_rows, (1, [1, 2]), (3, [4]), (6, None), (7, [1, None]), (None, [9, 9])],
    )
    assert_same_rows(
        top_k_neighbours(df, df, 20), brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert top_k_neighbours(df, df.limit(0), 3).isEmpty()
    assert top_k_neighbours(df.limit(0), df, 3).isEmpty()


def test_raises_when_score_overflows_long(spark):
    df = vectors(spark, [(0, [1 << 40]), (1, [1 << 40])])
    with pytest.raises(PythonException, match="does not fit"):
        top_k_neighbours(df, df, 1).collect()


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    inputs = [[-0.001, 0.5, 0.999], [math.nan, math.inf, -math.inf, None], None]
    assert evaluate_expression(
        spark, quantise(col("x"), 64), inputs, "array<float>"
    ) == [[-1, 32, 63], [None] * 4, None]


def test_sample_embeddings(spark, small_tables):
    expected = query_duckdb(small_tables, "embeddings", jobs.NEAREST_NEIGHBOURS_SQL)
    assert_same_rows(jobs.nearest_neighbours(spark, small_tables), expected)


def test_quantise_returns_null_when_component_overflows_long(spark):
    [vector] = evaluate_expression(
        spark, quantise(col("x"), 64), [[2.0**56, 2.0**57, -1e308]], "array<double>"
    )
    assert vector == [1 << 62, None, None]
