"""Anomaly scores for lab results that pass the fixed range checks but are unusual for the patient.

A *series* is one patient's readings of one test. The model is fitted on one held-out reading per series, so a
placeholder id with millions of results has no more weight than any other patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    percentile_approx,
    stddev_samp,
    zeroifnull,
)

from carestrata.clinical.labs import is_out_of_range, with_reference_ranges
from carestrata.feeds import SEQ
from carestrata.functions.nulls import not_null
from carestrata.operators.joins import join_lookup, join_skewed
from carestrata.workspace import materialize

HISTORY_PRIOR = 0.3
"""Prior weight, as a number of readings, that shrinks each series towards the population mean."""
MAX_INFLUENCE = 3.0
"""Z-scores are clipped to this magnitude when aggregated, so one bad reading does not distort the other scores."""
SUSPECT_SCORE = 4.0

_MAD_TO_STD = 1.4826
_MIN_SPREAD = 0.01
_SERIES_KEYS = ["patient_id", "test_name"]
_RIDGE_PENALTY = 1.0
"""Added to every sum of squares, so that coefficients fitted on only a few patients stay near zero."""


def anomaly_scores(
    labs: DataFrame, ranges: DataFrame, threshold: float = SUSPECT_SCORE
) -> DataFrame:
    """Score every result that has a patient id and is not already critical.

    A ridge regression per test predicts each standardised log value ``z`` from the other readings in its series
    and from the patient's levels in all other tests, which matter more for short series. ``anomaly_score`` is the
    absolute residual in robust standard deviations, estimated separately for results with and without a history.
    """
    results = materialize(
        with_reference_ranges(
            labs.filter(not_null(*_SERIES_KEYS, "test_value")), ranges
        )
        .filter(~is_out_of_range("critical") & (col("test_value") < float("inf")))
        .select(SEQ, *_SERIES_KEYS, "test_value"),
        "plausible-results",
    )
    log_value = log("test_value")
    test_stats = materialize(
        results.groupBy("test_name").agg(
            avg(log_value).alias("mean"),
            greatest(stddev_samp(log_value), lit(_MIN_SPREAD)).alias("std"),
        ),
        "test-scales",
    )
    z_score = (log_value - col("mean")) / col("std")
    standardised = join_lookup(results, test_stats, ["test_name"]).withColumn(
        "z", z_score
    )
    series = _with_residual_spread(
        _with_regression(_with_cross_test_estimates(_summarise_series(standardised)))
    )
    score = F.abs(col("z") - _predict("z")) / col("spread")
    return join_skewed(standardised, series, _SERIES_KEYS).select(
        *results.columns,
        exp(col("mean") + col("std") * _predict("z")).alias("expected_value"),
        "other_readings",
        score.alias("anomaly_score"),
        (score >= threshold).alias("suspect"),
    )


def _clip_z_score(z_col: str) -> Column:
    return greatest(least(z_col, lit(MAX_INFLUENCE)), lit(-MAX_INFLUENCE))


def _leave_one_out_level(z_col: str) -> Column:
    """Return the smoothed mean z-score of a series, excluding the reading in ``z_col``."""
    return (col("evidence") - _clip_z_score(z_col)) / (
        col("other_readings") + HISTORY_PRIOR
    )


def _predict(z_col: str) -> Column:
    return col("history_slope") * _leave_one_out_level(z_col) + col("from_other_tests")


def _summarise_series(standardised: DataFrame) -> DataFrame:
    """Aggregate to one row per series, with its ``latest`` z-score and its ``level`` (smoothed mean z-score)."""
    series = standardised.groupBy(*_SERIES_KEYS).agg(
        (count("*") - 1).alias("other_readings"),
        F.sum(_clip_z_score("z")).alias("evidence"),
        (F.sum(_clip_z_score("z")) / (count("*") + HISTORY_PRIOR)).alias("level"),
        max_by("z", SEQ).alias("latest"),
    )
    return materialize(series, "lab-series")


def _with_cross_test_estimates(series: DataFrame) -> DataFrame:
    """Add ``hint``: the level estimated from the patient's other tests, down-weighted as the series' history grows.

    A regression is fitted for each pair of tests that share a patient. Estimates are pooled by precision, so an
    uncorrelated test has no weight. A patient has one row per test, which bounds the size of the self-join.
    """
    other_tests = series.selectExpr(
        "patient_id", "test_name AS other_test", "level AS other_level"
    )
    pairs = (
        series.select(*_SERIES_KEYS, "level")
        .join(other_tests, "patient_id")
        .filter("test_name <> other_test")
    )
    x, y = col("other_level"), col("level")
    xx = F.sum(x * x) + _RIDGE_PENALTY
    xy = F.sum(x * y)
    yy = F.sum(y * y) + _RIDGE_PENALTY
    unexplained_var = 1 - xy * xy / (xx * yy)
    coefficients = pairs.groupBy("test_name", "other_test").agg(
        (xy / xx / unexplained_var).alias("pull"),
        (1 / unexplained_var - 1).alias("precision"),
    )
    pooled = (
        join_lookup(
            pairs, materialize(coefficients, "test-pairs"), ["test_name", "other_test"]
        )
        .groupBy(*_SERIES_KEYS)
        .agg((F.sum(col("pull") * x) / (1 + F.sum("precision"))).alias("hint"))
    )
    estimate = (
        zeroifnull("hint") * HISTORY_PRIOR / (col("other_readings") + HISTORY_PRIOR)
    )
    return materialize(
        series.join(pooled, _SERIES_KEYS, "left").withColumn("hint", estimate),
        "hinted-series",
    )


def _with_regression(series: DataFrame) -> DataFrame:
    """Regress ``latest`` on the leave-one-out level and ``hint`` per test, and add the columns ``_predict`` needs."""
    a = _leave_one_out_level("latest")
    b = col("hint")
    y = col("latest")
    aa = F.sum(a * a) + _RIDGE_PENALTY
    ab = F.sum(a * b)
    bb = F.sum(b * b) + _RIDGE_PENALTY
    ay = F.sum(a * y)
    by = F.sum(b * y)
    slopes = series.groupBy("test_name").agg(
        ((ay * bb - by * ab) / (aa * bb - ab * ab)).alias("history_slope"),
        ((by * aa - ay * ab) / (aa * bb - ab * ab)).alias("hint_slope"),
    )
    fitted = join_lookup(series, materialize(slopes, "test-slopes"), ["test_name"])
    return fitted.withColumn("from_other_tests", col("hint_slope") * b)


def _with_residual_spread(series: DataFrame) -> DataFrame:
    series = series.withColumn("has_history", col("other_readings") > 0)
    median_abs_error = percentile_approx(
        F.abs(col("latest") - _predict("latest")), 0.5, 1000
    )
    robust_stds = series.groupBy("test_name", "has_history").agg(
        greatest(median_abs_error * _MAD_TO_STD, lit(_MIN_SPREAD)).alias("spread")
    )
    return join_lookup(
        series, materialize(robust_stds, "error-spreads"), ["test_name", "has_history"]
    )
