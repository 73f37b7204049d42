"""Pathogenicity model that ranks variants of uncertain significance by their similarity to pathogenic variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, length, when, xxhash64

from carestrata.feeds import SEQ
from carestrata.functions.codes import is_benign, is_pathogenic
from carestrata.functions.text import normalize_text
from carestrata.models.classifier import (
    concat_tokens,
    level_tokens,
    assign_split,
    token,
    with_score,
)

FREQUENCY_LEVELS = 10
CODON_LENGTH = 3


def pathogenic_scores(variants: DataFrame, test_from: date) -> DataFrame:
    """Return ``label``, ``split`` and ``pathogenic_score`` per variant call, training on samples before ``test_from``.

    The features are the gene, variant type, frameshift flag, allele frequency and exact mutation. The mutation
    feature dominates once it has enough labelled examples.
    """
    label = when(is_pathogenic(), True).when(is_benign(), False)
    ref = normalize_text("ref_allele")
    alt = normalize_text("alt_allele")
    categorical_tokens = array(
        token("gene", normalize_text("gene")),
        token("type", normalize_text("variant_type")),
        token("frameshift", (length(alt) - length(ref)) % CODON_LENGTH != 0),
        token("mutation", xxhash64(normalize_text("gene"), "base_position", ref, alt)),
    )
    frequency_tokens = level_tokens(
        "frequency", col("allele_frequency") * FREQUENCY_LEVELS, FREQUENCY_LEVELS
    )
    examples = variants.select(
        SEQ,
        "variant_id",
        label.alias("label"),
        assign_split(label.isNotNull(), col("sample_date") >= test_from).alias("split"),
        concat_tokens(categorical_tokens, frequency_tokens).alias("tokens"),
    )
    return with_score(examples, "pathogenic_score")
