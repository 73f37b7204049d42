"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized in the
shared checkpoint directory, so executor loss never recomputes an earlier stage. All stages except the last only filter
rows: every input column passes through unchanged, even if its name conflicts with an internal column. Empty input
produces empty output, and texts are never truncated.

Executor buffers accumulate across stages, so the stages cap the Arrow batch size unless the session already configures
it. The cap must stay in effect until a stage's result is written; ``run`` removes it when the pipeline finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.columns import small_batches, use_small_batches
from carestrata.llm.decontamination import drop_contaminated
from carestrata.llm.jobs import QUALITY_METADATA, pack_token_sequences, read_table
from carestrata.llm.language import fit_language_classifier, filter_known_languages
from carestrata.llm.near_duplicates import drop_near_duplicates
from carestrata.llm.quality import fit_quality, filter_high_quality
from carestrata.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is treated as empty, and duplicate rows get the same result. If no document is labelled, all are kept.
    """
    use_small_batches(spark)
    return filter_high_quality(
        docs,
        fit_quality(
            docs, read_table(spark, sf_dir, "labels"), metadata=QUALITY_METADATA
        ),
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not resemble any language labelled in the corpus.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are classified but not used for training,
    and duplicate rows get the same result. If no text with letters has a ``lang`` to train on, all rows are kept.
    """
    use_small_batches(spark)
    model = fit_language_classifier(docs)
    return filter_known_languages(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ``doc_id`` per group.

    Rows with no words or a null id are kept. Rows with the same id are kept or dropped together.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table.

    Null and empty texts are kept. Rows with the same id, including a null id, are kept or dropped together.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences, returning one row per segment.

    A null or empty text yields a single end-of-document token. Duplicate rows and null document ids are packed as usual.
    """
    return pack_token_sequences(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    df = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            df = materialize(stage(spark, df, sf_dir), f"corpus-{name}")
    return df
