"""Group the spelling variants in a corpus by canonical form, using only built-in Spark functions.

Words at edit distance 1 are found with asymmetric signatures; see Qin et al., "Efficient Exact Edit Similarity Query
Processing with the Asymmetric Signature Scheme" (SIGMOD 2011). In each pair, the shorter or equal-length word emits two
disjoint *chunks* of q code points, half its length, and the other emits its positional *q-grams*. A single edit leaves
one chunk intact, shifted by at most one position, so an equi-join finds every pair and the edit distance verifies it.

Many words share a first or last half, creating hot buckets that are not joined directly. Two matching words are still
one edit apart once their shared chunk is removed, so hot buckets are split recursively on the signatures of the
remainders until none is left. No pair is lost, and the number of candidates stays linear in the number of signatures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from carestrata.llm.columns import lower_ascii, select_texts
from carestrata.operators.joins import join_skewed
from carestrata.operators.reshape import union_all
from carestrata.workspace import materialize

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
HOT_BUCKET_SIZE = 64
"""A bucket is split when both its chunk and q-gram counts exceed this threshold. It does not affect the result."""

_BUCKET_KEYS = ["bucket", "size"]


def tokenize_words(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``pattern`` in the text, after lowercasing A-Z.

    Null and empty texts yield no words, and long texts are not truncated. Duplicate rows are each tokenized, null ids
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    matches = regexp_extract_all(lower_ascii("text"), lit(pattern), 0)
    # Use explode_outer: with explode, Spark adds a filter on the array size and evaluates the regex twice per text.
    return (
        select_texts(docs)
        .select("doc_id", explode_outer(matches).alias("word"))
        .filter(isnotnull("word"))
    )


def spelling_variants(
    words: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    min_frequency_ratio: float = 5,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Find the canonical form of each distinct word with at least ``min_length`` code points and ``min_count`` rows.

    Returns ``word``, ``form``, ``root``, ``n`` (row count), ``n_near`` (number of neighbours at edit distance 1) and
    ``form_n``. The form is the most frequent neighbour, with ties broken by code-point order, provided it is at least
    ``min_frequency_ratio`` times as frequent; otherwise it and ``form_n`` are null. The root is the end of the chain of
    forms and identifies the group. Null words and other columns are ignored, and empty input returns no rows.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "A form has to be more frequent than its variants, or forms could run in a circle."
        )
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(counts.filter(col("n") >= min_count), "vocabulary")

    symmetric_pairs = array(
        struct("word", "near"),
        struct(col("near").alias("word"), col("word").alias("near")),
    )
    edges = find_one_edit_pairs(vocabulary, hot_bucket_size).select(
        inline(symmetric_pairs)
    )
    neighbours = (
        join_skewed(edges, vocabulary.toDF("near", "near_n"), ["near"])
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            F.min(struct(-col("near_n"), "near", "near_n")).alias("best"),
        )
    )
    form = when(col("best.near_n") >= col("n") * min_frequency_ratio, col("best"))
    word_forms = vocabulary.join(neighbours, "word", "left").select(
        "word",
        form["near"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    word_forms = materialize(word_forms, "word-forms")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, hot_bucket_size: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return each (``word``, ``near``) pair at edit distance 1 once. Input values of ``word`` must be distinct."""
    if hot_bucket_size < 1:
        raise ValueError("A bucket has to hold at least one word of each side.")
    # A word's q-grams are joined to the chunks of words that are the same length or one code point shorter.
    length = F.length("word")
    roles = [(True, length), (False, length), (False, length - 1)]
    roles = array(
        *[
            struct(lit(is_chunk).alias("is_chunk"), size.alias("size"))
            for is_chunk, size in roles
        ]
    )
    pending = vocabulary.select(
        "word", col("word").alias("rest"), lit(0).alias("bucket"), inline(roles)
    )

    pairs = []
    while True:
        signatures = materialize(_expand_signatures(pending), "word-signatures")
        is_hot = (
            least(count_if("is_chunk"), count_if(~col("is_chunk"))) > hot_bucket_size
        )
        # A remainder of one code point cannot be split, but the alphabet size limits how many there are.
        buckets = (
            signatures.filter("size >= 2")
            .groupBy(*_BUCKET_KEYS)
            .agg(is_hot.alias("is_crowded"))
        )
        hot_buckets = materialize(
            buckets.filter("is_crowded").select(*_BUCKET_KEYS), "crowded-chunks"
        )
        pairs.append(
            _verified_pairs(join_skewed(signatures, hot_buckets, _BUCKET_KEYS, "anti"))
        )
        if hot_buckets.isEmpty():
            return union_all(pairs).distinct()
        pending = join_skewed(signatures, hot_buckets, _BUCKET_KEYS, "semi")


def _expand_signatures(remainders: DataFrame) -> DataFrame:
    """Explode each row into one bucket per chunk or q-gram, removing that substring from ``rest``.

    ``size`` is the remainder length on the chunk side. Q-grams more than one position away from a chunk cannot match,
    so they are not generated.
    """
    remainder = col("rest")
    q = shiftright("size", 1)
    start = col("start")
    chunk_start = col("chunk_no") * q
    max_shift = when(col("is_chunk"), 0).otherwise(1)
    return (
        remainders.withColumn("chunk_no", explode(lit([0, 1])))
        .withColumn(
            "start", explode(sequence(chunk_start - max_shift, chunk_start + max_shift))
        )
        .filter(start.between(0, F.length(remainder) - q))
        .select(
            "word",
            "is_chunk",
            xxhash64(*_BUCKET_KEYS, "chunk_no", remainder.substr(start + 1, q)).alias(
                "bucket"
            ),
            (col("size") - q).alias("size"),
            overlay(remainder, lit(""), start + 1, q).alias("rest"),
        )
    )


def _verified_pairs(signatures: DataFrame) -> DataFrame:
    chunks = signatures.filter("is_chunk").select("bucket", "word")
    qgrams = signatures.filter("NOT is_chunk").select(
        "bucket", col("word").alias("near")
    )
    is_ordered = (col("word") < col("near")) | (F.length("word") < F.length("near"))
    is_one_edit_apart = levenshtein("word", "near", 1) == 1
    return (
        join_skewed(qgrams, chunks, ["bucket"])
        .filter(is_ordered & is_one_edit_apart)
        .select("word", "near")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, so chains are short.
    """
    roots = word_forms.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = materialize(
            join_skewed(roots, roots.toDF("root", "further"), ["root"], "left"),
            "word-roots",
        )
        roots = next_hops.select("word", coalesce("further", "root").alias("root"))
        if next_hops.filter(isnotnull("further")).isEmpty():
            return roots
