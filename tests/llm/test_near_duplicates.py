"""Test SetSketch's theoretical properties, and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from carestrata.llm import jobs, near_duplicates
from carestrata.llm.arrays import sizes_to_offsets
from carestrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from carestrata.llm.setsketch import JointEstimate, SetSketch
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import assert_same_rows


def brute_force(rows, width):
    shingles = {}
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    for a, b in combinations(shingles, 2):
        shared = len(shingles[a] & shingles[b])
        if shared and 100 * shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - shared
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def templated_pages(count, stock, phrases_per_page=10):
    """Generate synthetic pages from a shared template and a sample of `stock` boilerplate phrases."""
    template = " ".join(f"t{i}" for i in range(150))
    rng = random.Random(count)
    phrases = [
        " ".join(f"p{phrase_id}w{i}" for i in range(5)) for phrase_id in range(stock)
    ]
    return [
        " ".join([template, *rng.sample(phrases, phrases_per_page)])
        for _ in range(count)
    ]


def build_sketches(sets):
    return SetSketch().registers(
        np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets])
    )


def test_sketches_merge_by_elementwise_maximum():
    elements = np.random.default_rng(0).integers(1 << 64, size=5000, dtype=np.uint64)
    single, small, large, union, empty = build_sketches(
        [elements[:1], elements[1:40], elements[20:], elements, elements[:0]]
    )
    assert np.array_equal(np.maximum.reduce([single, small, large, empty]), union)


@pytest.mark.parametrize(
    "only_left, only_right, shared",
    [(10, 10, 80), (1, 0, 4), (200, 0, 800), (50, 10, 40)],
)
def test_joint_estimate_is_accurate_and_conservative(only_left, only_right, shared):
    union_size = only_left + only_right + shared
    elements = np.random.default_rng(1).integers(
        1 << 64, size=(500, union_size), dtype=np.uint64
    )
    left = build_sketches(elements[:, : only_left + shared])
    right = build_sketches(elements[:, only_left:])
    estimate = JointEstimate(
        SetSketch(), left, right, only_left + shared, only_right + shared
    )
    assert estimate.most_likely().mean() == pytest.approx(
        shared / union_size, abs=0.005
    )
    assert estimate.most_likely().std() <= 1.001 * (left == right).mean(axis=1).std()
    assert set(estimate.allows(0.8)) == {shared / union_size >= 0.8}


@pytest.mark.parametrize("block_shingles", [1 << 20, 15_000, 4_000])
def test_borderline_groups_transitive_matches_and_shared_passages(
    spark, block_shingles
):
    base = generate_text(0, 150)
    passage = generate_text(1, 100)
    chain_words = generate_text(2, 400).split()
    texts = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(80)]
    texts += [
        f"{passage} {generate_text(seed, 12 + seed % 30)}" for seed in range(100, 170)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -50))
    expected = brute_force(rows, 4)
    assert 40 < sum(row[-1] for row in expected) < 120
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width=4), block_shingles=block_shingles
    )
    assert_same_rows(groups, expected)


@pytest.fixture
def seated(monkeypatch):
    """Capture the DataFrame that assigns documents to comparison tiles."""
    captured = []
    assign_tiles = near_duplicates._seats
    monkeypatch.setattr(
        near_duplicates,
        "_seats",
        lambda *args: captured.append(assign_tiles(*args)) or captured[0],
    )
    return captured


def test_shared_passage_only_requires_tiles_for_matching_documents(spark, seated):
    # All texts share the passage's 400 shingles. A matching pair can have at most 100 unshared
    # shingles, which only the three shortest texts can satisfy.
    passage = " ".join(f"w{i}" for i in range(404))
    suffix_lengths = [49, 50, 51, *[52] * 300]
    rows = [
        (doc_id, passage + "".join(f" own{doc_id}x{i}" for i in range(n)))
        for doc_id, n in enumerate(suffix_lengths)
    ]
    groups = near_duplicate_groups(documents(spark, rows), block_shingles=4_000)
    assert_same_rows(
        groups.filter("NOT kept").select("doc_id", "component_id"), [(1, 0), (2, 0)]
    )
    assert seated[0].count() < 3 * len(rows)


def test_templated_pages_are_compared_only_when_sharing_rare_shingles(spark, seated):
    pages = templated_pages(600, stock=40)
    rows = list(
        enumerate(
            pages
            + [
                apply_random_edits(page, seed, 3 + seed % 5)
                for seed, page in enumerate(pages[:60])
            ]
        )
    )
    rows += [(0, pages[0].upper())]
    expected = brute_force(rows, 4)
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 60
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width=4), block_shingles=1 << 15
    )
    assert_same_rows(groups, expected)
    assert seated[0].filter("bucket < 0").count() > 0
    assert (
        seated[0]
        .select("bucket", "doc_id")
        .distinct()
        .groupBy("bucket")
        .count()
        .filter("count > 330")
        .isEmpty()
    )


def test_large_near_duplicate_group_skips_tiling(spark, seated):
    base = generate_text(0, 200)
    groups = near_duplicate_groups(
        documents(spark, [(i, apply_random_edits(base, i, i % 2)) for i in range(1500)])
    )
    assert groups.select("component_id").distinct().collect() == [(0,)]
    assert seated[0].isEmpty()


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc = generate_text(5, 150_000)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \n",
                "One two",
                "one\tTWO ",
                "two one",
                "É",
                "é",
                long_doc,
                f"{long_doc} more",
            ]
        ),
        *[
            (20, "a b c d e f g h"),
            (21, "a b c d e f g h i"),
            (22, "k l m n o p q"),
            (23, "k l m n o p q r"),
        ]
        * 2,
        (30, f"{long_doc[: len(long_doc) // 2]} {generate_text(6, 75_000)}"),
    ]
    docs = documents(spark, [*rows, (None, "one two")])
    expected = [*brute_force(rows, 5), (None, 1, None, True)]
    assert {doc_id for doc_id, *_, is_kept in expected if not is_kept} == {5, 10, 21}
    assert_same_rows(near_duplicate_groups(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )


def test_handles_empty_table_and_rejects_threshold_too_low_for_sketch(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="miss links"):
        SimilarityConfig(percent=50)


def test_sample_documents(spark, small_tables):
    rows = (
        jobs.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        jobs.near_duplicate_documents(spark, small_tables), brute_force(rows, 4)
    )
