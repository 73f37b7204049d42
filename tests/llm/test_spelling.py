"""Test spelling variants against an all-pairs comparison, using synthetic words and typos."""

import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import pytest

from carestrata.llm import jobs, spelling
from carestrata.llm.spelling import (
    find_one_edit_pairs,
    tokenize_words,
    spelling_variants,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, table


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and (
        a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def brute_force_clashes(words):
    counts = {
        word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_matches = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def tokenize(text):
    return re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def create_word_df(spark, words):
    return with_conflicting_columns(
        table(spark, "word string", [(word,) for word in words])
    )


@pytest.mark.parametrize("crowd", [1, 64])
def test_finds_each_pair_once_regardless_of_bucket_splitting(spark, crowd):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("aé\U0001d4b6", [5, 3, 1], k=rng.randrange(12)))
        for _ in range(2500)
    }
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    expected = [
        pair for pair in combinations(sorted_words, 2) if is_one_edit_apart(*pair)
    ]
    assert len(expected) > 2000
    assert_same_rows(find_one_edit_pairs(create_word_df(spark, words), crowd), expected)


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_verify = spelling._verified_pairs
    candidate_counts = []

    def count_and_verify(signatures):
        bucket_counts = (
            signatures.groupBy("bucket").pivot("is_chunk", [True, False]).count()
        )
        candidate_counts.append(
            bucket_counts.selectExpr("zeroifnull(sum(`true` * `false`))").first()[0]
        )
        return original_verify(signatures)

    monkeypatch.setattr(spelling, "_verified_pairs", count_and_verify)
    words = [
        "prefixed" + "".join(letter * 2 for letter in suffix)
        for suffix in product("abcdefgh", repeat=4)
    ]
    assert find_one_edit_pairs(create_word_df(spark, words)).isEmpty()
    assert sum(candidate_counts) < len(words) ** 2 / 20


def test_corrections_require_frequency_ratio_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    counts = {
        "abcdefgh": 5,
        "abcdefg": 25,
        "abcdeff": 125,
        "abcdfff": 625,
        "abcffff": 3125,
        "abfffff": 15_625,
    }
    counts |= {
        "tiedup": 6,
        "tiedép": 30,
        "tiedzp": 30,
        "almost": 6,
        "almosts": 29,
        "rarely": 4,
        "short": 99,
    }
    words = list(Counter(counts).elements())
    actual = spelling_variants(create_word_df(spark, [*words, None])).collect()
    assert_same_rows(actual, brute_force_clashes(words))
    resolved = {row.word: (row.form, row.root) for row in actual}
    assert (
        resolved["abcdefgh"] == ("abcdefg", "abfffff")
        and resolved["tiedup"][0] == "tiedzp"
        and resolved["almost"][0] is None
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_word = "ab" * 3000
    rows = [(1, None), (2, ""), *[(None, "ÉCLAIR-Éclair×2 éclair")] * 5]
    rows.append((3, f"{long_word} {long_word}c " * 5 + "Éclairs " * 99_999))
    docs = documents(spark, rows)
    expected = brute_force_clashes(word for _, text in rows for word in tokenize(text))
    assert len(expected) == 6
    assert_same_rows(spelling_variants(tokenize_words(docs)), expected)
    assert spelling_variants(tokenize_words(docs.limit(0))).isEmpty()


def test_sample_documents(spark, small_tables):
    words = [
        word
        for doc in jobs.read_table(spark, small_tables, "documents").collect()
        for word in tokenize(doc.text)
    ]
    assert_same_rows(
        jobs.document_spellings(spark, small_tables), brute_force_clashes(words)
    )
