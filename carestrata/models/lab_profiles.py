"""Cluster patients with k-means by their values in the most common lab tests."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    lit,
    log,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from carestrata.clinical.labs import get_most_frequent_tests
from carestrata.functions.nulls import not_null
from carestrata.workspace import materialize, run_concurrently, small_table

PROFILE_TESTS = 4
NUM_CLUSTERS = 5
SEEDS = (1, 2, 3)
"""K-means can converge to a poor local optimum, so it runs once per seed and the lowest-cost model is kept."""

_SPREAD_EPSILON = 1e-12
_RESULT_SCHEMA = (
    "patient_id string, reading_count long, cluster_no int, distance double"
)


def cluster_patients(
    labs: DataFrame, n_tests: int = PROFILE_TESTS, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the cluster and centroid distance for each patient with values in all of the top ``n_tests`` tests.

    A patient's feature vector is their mean log value per test, standardised across these patients.
    """
    patient_tests = materialize(
        labs.filter(not_null("test_name", "test_value"))
        .groupBy("patient_id", "test_name")
        .agg(count("*").alias("weight"), avg(log("test_value")).alias("typical")),
        "patient-tests",
    )
    test_names = [
        row.test_name
        for row in get_most_frequent_tests(patient_tests, n_tests).collect()
    ]
    features = {f"axis_{i}": name for i, name in enumerate(test_names)}
    patients = materialize(
        patient_tests.filter(F.col("test_name").isin(test_names))
        .groupBy("patient_id")
        .agg(
            F.sum("weight").alias("reading_count"),
            *[
                F.max(when(F.col("test_name") == name, F.col("typical"))).alias(col)
                for col, name in features.items()
            ],
        )
        .filter(not_null("patient_id", *features)),
        "patient-points",
    )
    n_rows, *stats = patients.agg(
        count("*"), *[array(avg(col), stddev_samp(col)) for col in features]
    ).first()
    if n_rows == 0:
        return small_table(labs.sparkSession, _RESULT_SCHEMA)

    z_scores = [
        (F.col(col) - mean) / std if (std or 0) > _SPREAD_EPSILON else lit(0.0)
        for col, (mean, std) in zip(features, stats, strict=True)
    ]
    points = patients.select(
        "patient_id", "reading_count", array(*z_scores).alias("point")
    )
    # MLlib cannot fit points that are all identical; after standardisation, they lie at the origin.
    has_variance = any((std or 0) > _SPREAD_EPSILON for _, std in stats)
    centroids = (
        _fit_centroids(points, n_clusters) if has_variance else [[0.0] * len(features)]
    )
    distances = [
        struct(_distance_to(centroid).alias("distance"), lit(i).alias("cluster_no"))
        for i, centroid in enumerate(centroids)
    ]
    return points.withColumn("nearest", array_min(array(*distances))).select(
        "patient_id", "reading_count", "nearest.cluster_no", "nearest.distance"
    )


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    fit_jobs = [
        partial(KMeans(k=n_clusters, seed=seed, tol=0.01).fit, vectors)
        for seed in SEEDS
    ]
    best_model = min(
        run_concurrently(points.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _distance_to(centroid: list[float]) -> Column:
    return sqrt(
        sum((F.col("point")[i] - value) ** 2 for i, value in enumerate(centroid))
    )
