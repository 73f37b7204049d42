"""Predict the risk of diabetic-range HbA1c from a patient's other records, to screen untested patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    log,
    right,
    stddev_samp,
    try_divide,
    when,
)

from carestrata.clinical.cohorts import DIABETIC_HBA1C
from carestrata.clinical.conditions import patient_conditions
from carestrata.clinical.labs import HBA1C
from carestrata.functions.nulls import not_null
from carestrata.models.classifier import (
    concat_tokens,
    level_tokens,
    assign_split,
    token,
    with_score,
)
from carestrata.operators.joins import join_skewed
from carestrata.workspace import materialize

HELD_OUT_ID_SUFFIXES = ("0", "5")

LEVELS_PER_STD = 2
MAX_LAB_LEVEL = 5
YEARS_PER_AGE_LEVEL = 10
MAX_AGE_LEVEL = 10


def risk_scores(
    labs: DataFrame, diagnoses: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return ``label``, ``split`` and ``risk_score`` for every patient with lab results.

    The features are the patient's standardised mean log value for each non-HbA1c test, their conditions, age and sex.
    HbA1c is used only to derive the label.
    """
    patient_tests = materialize(
        labs.filter(not_null("patient_id"))
        .groupBy("patient_id", "test_name")
        .agg(
            F.max("test_value").alias("peak"), avg(log("test_value")).alias("typical")
        ),
        "patient-tests",
    )
    test_stats = (
        patient_tests.filter(col("test_name") != HBA1C)
        .groupBy("test_name")
        .agg(avg("typical").alias("mean"), stddev_samp("typical").alias("std"))
    )
    level = try_divide(col("typical") - col("mean"), "std") * LEVELS_PER_STD
    lab_features = (
        join_skewed(patient_tests, test_stats, ["test_name"], "left")
        .groupBy("patient_id")
        .agg(
            (
                F.max(when(col("test_name") == HBA1C, col("peak"))) > DIABETIC_HBA1C
            ).alias("label"),
            # The list is bounded to a few tokens per test in the catalogue, regardless of the patient's result count.
            flatten(
                collect_list(level_tokens(col("test_name"), level, MAX_LAB_LEVEL))
            ).alias("levels"),
        )
    )
    demographics = patients.groupBy("patient_id").agg(
        avg("age_years").alias("age"), F.min("sex").alias("sex")
    )
    tokens = concat_tokens(
        col("levels"),
        col("categories"),
        level_tokens("age", col("age") / YEARS_PER_AGE_LEVEL, MAX_AGE_LEVEL),
        array(token("sex", col("sex"))),
    )
    is_held_out = right("patient_id", lit(1)).isin(*HELD_OUT_ID_SUFFIXES)
    split = assign_split(isnotnull("label"), is_held_out)
    examples = (
        lab_features.join(patient_conditions(diagnoses), "patient_id", "left")
        .join(demographics, "patient_id", "left")
        .select("patient_id", "label", split.alias("split"), tokens.alias("tokens"))
    )
    return with_score(examples, "risk_score")
