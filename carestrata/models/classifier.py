"""Shared utilities for supervised models: train/test splits, a classifier over token sets, and evaluation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    concat,
    count,
    count_if,
    flatten,
    lit,
    sequence,
    transform,
    when,
)

from carestrata.workspace import materialize, new_workspace

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

HASH_BUCKETS = 1 << 18
"""Number of feature hashing buckets. Hashing bounds the model size without collecting or pruning a vocabulary."""
SCORE_DECIMALS = 4


def assign_split(is_labelled: Column, is_held_out: Column) -> Column:
    """Assign each row to a split. Labelled rows with a null ``is_held_out`` go to the train split."""
    return when(is_labelled, when(is_held_out, TEST).otherwise(TRAIN)).otherwise(
        UNLABELLED
    )


def token(name: Column | str, *values: Column) -> Column:
    """Return the feature token ``name=value``, or null if any value is null."""
    return concat(
        lit(name), *[concat(lit("="), value.cast("string")) for value in values]
    )


def level_tokens(name: Column | str, level: Column, limit: int) -> Column:
    """Thermometer-encode ``level``: one token per integer from 0 to its rounded value, clipped to +/- ``limit``.

    Adjacent levels share most of their tokens, so a linear model learns a smooth curve over them.
    """
    clipped = (
        when(level > limit, limit)
        .when(level < -limit, -limit)
        .otherwise(F.round(level))
        .cast("int")
    )
    return transform(sequence(lit(0), clipped), lambda step: token(name, step))


def concat_tokens(*arrays: Column) -> Column:
    """Concatenate token arrays, dropping null arrays and null tokens."""
    return array_compact(flatten(array_compact(array(*arrays))))


def make_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )


def with_score(
    examples: DataFrame, output_col: str, max_iterations: int = 20
) -> DataFrame:
    """Fit a logistic regression on the train ``split`` and replace ``tokens`` with the probability of a true ``label``.

    If the train split does not contain both classes, every row gets its smoothed positive rate instead.
    """
    passthrough_cols = [name for name in examples.columns if name != "tokens"]
    examples = materialize(
        examples.withColumn("tokens", array_append("tokens", "any")), "examples"
    )
    train = examples.filter(col("split") == TRAIN).select(
        "tokens", col("label").cast("double")
    )
    total, positives = train.agg(count("*"), count_if(col("label") == 1)).first()
    if positives in (0, total):
        return examples.select(
            *passthrough_cols, lit((positives + 1) / (total + 2)).alias(output_col)
        )

    # An L2 penalty of 1 / total equals a standard normal prior on each weight, whose effect shrinks as the data grows.
    estimator = LogisticRegression(
        maxIter=max_iterations, regParam=1 / total, standardization=False, tol=1e-4
    )
    # Save and reload the model to drop its reference to the session, which Spark 4.1 cannot serialize for tasks once
    # the session has observed any metrics.
    hashing_tf = make_hashing_tf()
    model_path = new_workspace(examples.sparkSession, "classifier")
    estimator.fit(hashing_tf.transform(train)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hashing_tf.transform(examples)
    )
    return scored.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias(output_col)
    )


def held_out_auc(scored: DataFrame, score_col: str) -> float | None:
    """Return the area under the ROC curve on the test split, or None if it does not contain both classes.

    Scores are rounded to ``SCORE_DECIMALS`` places to bound the number of points collected to the driver.
    """
    score_counts = (
        scored.filter(col("split") == TEST)
        .groupBy(F.round(score_col, SCORE_DECIMALS))
        .agg(count_if(col("label")), count_if(~col("label")))
        .collect()
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(score_counts):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None
