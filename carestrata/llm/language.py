"""Identify languages with a nearest-centroid classifier over TF-IDF vectors of byte n-grams.

Each language has several centroids, so that different scripts or genres are not averaged together. Short texts are
further from every centroid than long ones, so rejection thresholds are calibrated by language and text length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    floor,
    log1p,
    shiftrightunsigned,
    when,
    xxhash64,
)

from carestrata.llm.arrays import (
    CHUNK_ROW_BITS,
    SparseRows,
    sizes_to_offsets,
    rechunk_batches,
    from_binary,
    sum_lists,
    offsets_to_list_indices,
    tally,
)
from carestrata.llm.columns import make_chunked_udf, select_texts
from carestrata.llm.words import LETTERS, SPACE, Words

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_LETTER_PATTERN = r"\p{L}"
_LENGTH_BINS = 40
_HASH_BINS_PER_LOG_UNIT = 16
_CLUSTERING_STEPS = 10
_CENTROIDS_PER_BATCH = 16


@dataclass(frozen=True)
class NgramHasher:
    """Counts n-grams of lowercased UTF-8 bytes in ``2 ** bits`` hash buckets. Runs of ASCII non-letters become one space."""

    orders: Sequence[int] = (2, 3)
    bits: int = 16

    def __post_init__(self):
        if not (set(self.orders) <= {2, 3, 4} and self.bits + CHUNK_ROW_BITS <= 32):
            raise ValueError(
                f"N-grams have 2 to 4 bytes and are hashed to at most {32 - CHUNK_ROW_BITS} bits."
            )

    def counts(self, texts: pa.Array) -> SparseRows:
        words = Words(pc.utf8_lower(texts), LETTERS)
        is_word_byte = words.data != SPACE
        stream = words.data[
            np.concatenate(([True], is_word_byte[1:] | is_word_byte[:-1]))
        ].astype(np.uint32)
        # The space before a text's first word is the last byte of the previous text, or the first byte of the stream.
        row_keys = (
            offsets_to_list_indices(
                sizes_to_offsets(words.lengths + 1)[words.bounds], np.uint32
            )
            << self.bits
        )
        keys, ngrams = [], stream
        for order in range(2, max(self.orders) + 1):
            ngrams = ngrams[:-1] << 8 | stream[order - 1 :]
            if order in self.orders:
                start_row_keys = row_keys[: len(ngrams)]
                keys.append(
                    (start_row_keys | ngrams * np.uint32(0x9E3779B1) >> 32 - self.bits)[
                        start_row_keys == row_keys[order - 2 :]
                    ]
                )
        unique_keys, counts = tally(np.concatenate(keys))
        offsets = np.searchsorted(
            unique_keys >> self.bits, np.arange(len(texts) + 1, dtype=np.uint32)
        )
        return SparseRows(
            offsets,
            (unique_keys & (1 << self.bits) - 1).astype(np.int64),
            counts.astype(np.float32),
        )


@dataclass(frozen=True, eq=False)
class CentroidModel:
    """Model trained by ``fit_language_classifier``. Its size scales with the number of languages, not the corpus size.

    Attributes:
        centroids: matrix with one unit-norm column per centroid.
        centroid_languages: index into ``languages`` for each centroid.
        cutoffs: cosine similarity below which a text is rejected, by language and length bin.
    """

    space: NgramHasher
    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    centroid_languages: np.ndarray
    cutoffs: np.ndarray

    def classify(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        counts = self.space.counts(texts)
        vectors = _to_unit_tfidf(counts, self.idf)
        length_bins = np.log2(1 + sum_lists(counts.values, counts.bounds)).astype(
            np.int32
        )
        scores = np.full(len(texts), -1.0)
        language_ids = np.full(len(texts), len(self.languages))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for start in range(0, self.centroids.shape[1], _CENTROIDS_PER_BATCH):
            cosines = vectors.times(
                self.centroids[:, start : start + _CENTROIDS_PER_BATCH]
            )
            is_closer = has_letter & (cosines.max(axis=1) > scores)
            scores[is_closer] = cosines[is_closer].max(axis=1)
            language_ids[is_closer] = self.centroid_languages[
                start + cosines[is_closer].argmax(axis=1)
            ]
        is_rejected = language_ids == len(self.languages)
        has_language = ~is_rejected
        is_rejected[has_language] = (
            scores[has_language]
            < self.cutoffs[language_ids[has_language], length_bins[has_language]]
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(language_ids),
            "score": scores.clip(0, 1),
            "rejected": is_rejected,
            "length_class": length_bins,
        }


def fit_language_classifier(
    labelled_docs: DataFrame,
    *,
    hasher: NgramHasher = NgramHasher(),
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    cutoff_ratio: float = 0.5,
) -> CentroidModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no language label or no letters.

    Document frequencies and cutoffs are computed from all rows. Only the clustering uses a sample.

    Args:
        sample_per_language: maximum number of distinct texts to cluster per language, sampled by hash.
        cutoff_ratio: a text is rejected if its cosine similarity is below this fraction of the mean for its language
            and length.
    """
    examples = labelled_docs.select(
        col("text").cast("string"), col("lang").cast("string")
    )
    examples = examples.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    max_languages = MAX_MODEL_BYTES // (4 * centroids_per_language << hasher.bits)
    language_counts = (
        labelled_docs.select(col("lang").cast("string"))
        .dropna()
        .groupBy("lang")
        .count()
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"The centroids of more than {max_languages} languages do not fit; use fewer bits."
        )
    idf = _compute_idf(examples, hasher, dict(language_counts))

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = SparseRows.from_arrow(group.sort_by("draw")[:sample_per_language])
        centroids = [
            row.tobytes()
            for row in _fit_spherical_kmeans(vectors, centroids_per_language, len(idf))
        ]
        return pa.table(
            {"lang": group["lang"].take([0] * len(centroids)), "centroid": centroids}
        )

    def vectorise(texts: pa.Array) -> dict[str, pa.Array]:
        return _to_unit_tfidf(hasher.counts(texts), idf).to_arrow()

    centroid_table = (
        _sample_per_language(examples, sample_per_language)
        .withColumn(
            "vector",
            make_chunked_udf(vectorise, "columns binary, values binary")("text"),
        )
        .select("lang", "draw", "vector.*")
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary")
        .toArrow()
        .sort_by("lang")
    )
    languages = pc.unique(centroid_table["lang"])
    model = CentroidModel(
        hasher,
        idf,
        languages.to_pylist(),
        centroids=from_binary(centroid_table["centroid"], np.float32)[0]
        .reshape(-1, len(idf))
        .T.copy(),
        centroid_languages=pc.index_in(centroid_table["lang"], languages).to_numpy(),
        cutoffs=np.zeros((len(languages), _LENGTH_BINS)),
    )
    return replace(model, cutoffs=cutoff_ratio * _compute_mean_cosines(examples, model))


def identify_languages(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected`` per row.

    Predictions use the full text and no other columns. A rejected text still reports its nearest language, with ties
    broken by language name. If a text is null or has no letters, or the model has no languages, the text is rejected
    as ``und`` with score 0. Duplicate rows and null ids are preserved, and an empty input gives an empty result.
    """
    predictions = select_texts(docs).select(
        "doc_id", _predict_language(model).alias("verdict")
    )
    return predictions.select(
        "doc_id", "verdict.lang_pred", "verdict.score", "verdict.rejected"
    )


def filter_known_languages(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` would reject. Preserves all columns and requires no shuffle."""
    return docs.filter(~_predict_language(model)["rejected"])


def _predict_language(model: CentroidModel) -> Column:
    classify_udf = make_chunked_udf(
        model.classify,
        "lang_pred string, score double, rejected boolean, length_class int",
    )
    return classify_udf(col("text").cast("string"))


def _compute_idf(
    examples: DataFrame, hasher: NgramHasher, language_counts: Mapping[str, int]
) -> np.ndarray:
    """Compute inverse document frequencies, weighting texts so that all languages contribute about equally.

    Without the weighting, the most frequent language would be outscored in every mixed-language text. Each task emits
    one partial count per bucket. An extra bucket at the end holds the weighted number of texts.
    """
    num_buckets = (1 << hasher.bits) + 1
    language_weights = {
        language: round(max(language_counts.values()) / count)
        for language, count in language_counts.items()
    }

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_buckets, np.int64)
        for chunk in rechunk_batches(batches, "text"):
            ngrams = hasher.counts(chunk["text"])
            weights = [
                language_weights[language] for language in chunk["lang"].to_pylist()
            ]
            doc_freqs += np.bincount(
                ngrams.columns, np.repeat(weights, np.diff(ngrams.bounds)), num_buckets
            ).astype(np.int64)
            doc_freqs[-1] += sum(weights)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "bucket long, texts long"
    )
    totals = np.bincount(
        *(
            column.to_numpy()
            for column in partial_counts.groupBy("bucket").sum("texts").toArrow()
        ),
        num_buckets,
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_per_language(examples: DataFrame, sample_size: int) -> DataFrame:
    """Return each language's ``sample_size`` distinct texts with the lowest hashes, plus a few extra.

    Only the sampled texts are shuffled. To avoid sorting all of a language's hashes in one task, they are counted in a
    few hundred log-scale bins, which get narrower towards zero.
    """
    hashed = examples.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    hash_bin = floor(log1p("draw") * _HASH_BINS_PER_LOG_UNIT)
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("class")
    ) - col("count")
    cutoff_bins = (
        hashed.select("lang", "draw")
        .distinct()
        .groupBy("lang", hash_bin.alias("class"))
        .count()
        .withColumn("lower", preceding_count)
        .filter(col("lower") < sample_size)
        .groupBy("lang")
        .agg(F.max("class").alias("last_class"))
    )
    return (
        hashed.join(broadcast(cutoff_bins), "lang")
        .filter(hash_bin <= col("last_class"))
        .distinct()
    )


def _to_unit_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = counts.values * idf[counts.columns]
    norms = np.sqrt(sum_lists(weights * weights, counts.bounds))
    return SparseRows(
        counts.bounds,
        counts.columns,
        weights / np.repeat(norms, np.diff(counts.bounds)),
    )


def _fit_spherical_kmeans(
    vectors: SparseRows, num_clusters: int, num_features: int
) -> np.ndarray:
    """Fit cosine k-means centroids, starting from a round-robin assignment. Empty clusters are dropped."""
    row_indices = offsets_to_list_indices(vectors.bounds)
    assignments = np.arange(len(vectors.bounds) - 1) % num_clusters
    for _ in range(_CLUSTERING_STEPS):
        sums = np.bincount(
            assignments[row_indices] * num_features + vectors.columns,
            vectors.values,
            num_clusters * num_features,
        )
        sums = sums.reshape(num_clusters, num_features)[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = vectors.times(centroids.T).argmax(axis=1)
    return centroids


def _compute_mean_cosines(examples: DataFrame, model: CentroidModel) -> np.ndarray:
    """Compute the mean cosine of correctly classified texts by language and length bin, interpolating missing bins."""
    means = (
        examples.select("lang", _predict_language(model).alias("verdict"))
        .groupBy("lang", "verdict.length_class")
        .agg(avg(when(col("verdict.lang_pred") == col("lang"), col("verdict.score"))))
        .collect()
    )
    points_by_language = {language: [(0, 0.0)] for language in model.languages}
    for language, length_bin, cosine in means:
        if cosine is not None and language in points_by_language:
            points_by_language[language].append((length_bin, cosine))
    curves = [
        np.interp(np.arange(_LENGTH_BINS), *zip(*sorted(points)))
        for points in points_by_language.values()
    ]
    return np.reshape(curves, model.cutoffs.shape)
