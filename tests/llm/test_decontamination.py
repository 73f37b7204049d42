"""Tests for decontamination against a dynamic programming reference. The benchmark items are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import jobs
from carestrata.llm.cgk import find_closest_substring
from carestrata.llm.decontamination import (
    BenchmarkIndex,
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    hash_words,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table


def detect_leaks(texts, index):
    return list(index.leaks(*hash_words(pa.array(texts))))


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


def brute_force(passage, text):
    column = list(range(len(passage) + 1))
    candidates = [(column[-1], 0)]
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for i, passage_symbol in enumerate(passage):
            column.append(
                min(
                    previous[i] + (passage_symbol != symbol),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["changed"], ["added", words[position]]]
        )
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_vector_edit_distance_matches_brute_force(passage, text):
    assert find_closest_substring(passage, text) == brute_force(passage, text)


def test_meets_target_recall_at_max_edit_distance():
    rng = random.Random(0)
    items = [generate_text(seed, 5 + seed % 60) for seed in range(120)]
    copies = [
        apply_random_edits(item, len(item.split()) // 5, rng) for item in items * 10
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), LeakRule()
    )
    texts = [
        f"{generate_text(1000 + n, n % 3 * 20)} {copy} {generate_text(5000 + n, n % 2 * 20)}"
        for n, copy in enumerate(copies)
    ]
    matches = {(row, item_id) for row, item_id, *_ in detect_leaks(texts, index)}
    assert sum(
        (row, row % len(items)) in matches for row in range(len(texts))
    ) >= 0.99 * len(texts)


def distinct_words(rng, count):
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


@pytest.mark.parametrize("length", [10, 30, 60, 65, 300])
def test_meets_target_recall_for_each_edit_type_and_spacing(length):
    rng = random.Random(length)
    num_edits = length // 5
    items = [distinct_words(rng, length) for _ in range(500)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": [*map(" ".join, items)]}),
        LeakRule(),
    )

    def make_contaminated_text(item, replacement, is_contiguous):
        start = rng.randrange(length - num_edits + 1 if is_contiguous else 5)
        positions = (
            range(start, start + num_edits)
            if is_contiguous
            else range(start, length, 5)
        )
        words = [
            replacement.format(word) if position in positions else word
            for position, word in enumerate(item)
        ]
        return " ".join(distinct_words(rng, 15) + words + distinct_words(rng, 15))

    for edit_pattern in product(["", "changed", "added {}"], [False, True]):
        leaks = detect_leaks(
            [make_contaminated_text(item, *edit_pattern) for item in items], index
        )
        assert sum(row == item_id for row, item_id, *_ in leaks) >= 0.99 * len(
            items
        ), edit_pattern


def test_matching_is_consistent_across_passage_length_boundary():
    rng = random.Random(2)
    items = [distinct_words(rng, length) for length in (64, 65, 129)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": [*map(" ".join, items)]}),
        LeakRule(),
    )
    texts = [
        item[: len(item) * percent // 100]
        for item in items
        for percent in (42, 60, 79, 82, 100)
    ]
    expected = [
        (row, item_id, len(item), *best_match)
        for item_id, item in enumerate(items)
        for row, text in enumerate(texts)
        if (best_match := brute_force(item, text))[0] <= len(item) // 5
    ]
    assert len(expected) == 6
    assert detect_leaks([*map(" ".join, texts)], index) == expected


def test_edit_distances_are_exact_regardless_of_index_shard_count(spark):
    rng = random.Random(1)
    items = list(enumerate(generate_text(seed, 20 + 8 * seed) for seed in range(5)))
    rows = [
        (
            n,
            f"{generate_text(100 + n, 30)} {apply_random_edits(items[n % 5][1], (0, 1, 3, 18)[n % 4], rng)}",
        )
        for n in range(40)
    ]
    expected = [
        (doc_id, item_id, len(item.split()), *best_match)
        for doc_id, text in rows
        for item_id, item in items
        if (best_match := brute_force(item.split(), text.split()))[0]
        <= len(item.split()) // 5
    ]
    assert len(expected) == 30
    for size in (1 << 20, 400):
        assert_same_rows(
            find_leaks(
                documents(spark, rows), benchmark(spark, items), max_index_bytes=size
            ),
            expected,
        )


def test_corpus_is_scanned_once_regardless_of_index_shard_count(spark):
    items = [(key, generate_text(key, 12, "south")) for key in range(12)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(
        spark, [(key, f"{generate_text(key, 50)} {text}") for key, text in items]
    ).select("doc_id", "text")
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark(spark, items),
        max_index_bytes=100,
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(key, key) for key, _ in items]
    )
    assert rows_read.value == len(items)


def test_handles_edge_case_rows_and_empty_input(spark):
    question = "Which café on the Straße opens first, and why?"
    long_item = generate_text(1, 1000, "south")
    items = [(7, question), (3, question), (4, question.upper()), (5, None), (6, "?!")]
    items += [(None, long_item), (8, "東京の天気は晴れですか")]
    rows = [
        (1, None),
        (2, ""),
        *[(3, "“WHICH café—on the STRASSE\nopens first” and why")] * 2,
        (4, f"{generate_text(2, 300_000)} {question}"),
        (5, "which café on the"),
        (6, "Straße opens first and why"),
        (7, " ".join(long_item.split()[150:])),
        (8, " ".join(long_item.split()[500:640])),
        (None, "質問、東京の天気は晴れですか。はい"),
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, items)
    expected_clean = [(doc_id, False, None, None) for doc_id in (1, 2, 5, 6, 8)]
    expected_leaks = [
        *[(3, True, 3, 0)] * 2,
        (4, True, 3, 0),
        (7, True, None, 150),
        (None, True, 8, 0),
    ]
    assert_same_rows(flag_contaminated(docs, items), expected_clean + expected_leaks)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id"), [row[:1] for row in expected_clean])
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert flag_contaminated(docs.limit(0), items).isEmpty()


def test_single_word_items_require_exact_word_match():
    index = BenchmarkIndex(pa.table({"item_id": [1], "text": ["xyzzy"]}), LeakRule())
    assert detect_leaks(["xyzz y", "say Xyzzy!", ""], index) == [(1, 1, 1, 0, 2)]


def test_flags_verbatim_leaks_in_sample_documents(spark, medium_tables):
    items, docs = (
        jobs.read_table(spark, medium_tables, name).collect()
        for name in ("benchmark", "documents")
    )
    verbatim = {
        doc.doc_id
        for doc in docs
        if any(item.text.casefold() in doc.text.casefold() for item in items)
    }
    flagged = {
        row.doc_id
        for row in jobs.contaminated_documents(spark, medium_tables)
        .filter("contaminated")
        .collect()
    }
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)
