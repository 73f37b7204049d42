"""Comorbidity analyses. A condition is the three-character category of an ICD-10 diagnosis code."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from carestrata.functions.codes import icd10_category
from carestrata.functions.nulls import not_null
from carestrata.workspace import materialize, small_table

MIN_SHARED_PATIENTS = 5
MIN_SUPPORT = Fraction(5, 1000)

_FREQUENT_ITEMSET_SCHEMA = (
    "categories string, set_size int, patient_count bigint, support double"
)


def patient_conditions(diagnoses: DataFrame) -> DataFrame:
    """Collect each patient's sorted, distinct ``categories``. The number of ICD-10 categories bounds the array."""
    return (
        diagnoses.select("patient_id", icd10_category("icd10_code").alias("category"))
        .filter(not_null("patient_id", "category"))
        .groupBy("patient_id")
        .agg(sort_array(collect_set("category")).alias("categories"))
    )


def find_comorbidity_pairs(
    diagnoses: DataFrame, min_patients: int = MIN_SHARED_PATIENTS
) -> DataFrame:
    """Return pairs of conditions that co-occur in at least ``min_patients`` patients, with their lift.

    Computes the upper triangle of the co-occurrence matrix, whose diagonal gives each condition's patient
    count. Map-side aggregation bounds the shuffle by the number of category pairs, and no self-join on
    diagnoses is needed.
    """
    conditions = patient_conditions(diagnoses)
    categories = col("categories")
    remaining_categories = F.slice(categories, col("place") + 1, size(categories))
    diagonal_count = F.max(
        when(col("category_a") == col("category_b"), col("patients_both"))
    )
    total_patients = conditions.agg(count_if(size(categories) > 0)).scalar()
    return (
        conditions.select(
            categories, posexplode(categories).alias("place", "category_a")
        )
        .select("category_a", explode(remaining_categories).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(count("*").alias("patients_both"))
        .filter(col("patients_both") >= min_patients)
        .withColumn("patients_a", diagonal_count.over(Window.partitionBy("category_a")))
        .withColumn("patients_b", diagonal_count.over(Window.partitionBy("category_b")))
        .filter(col("category_a") < col("category_b"))
        .withColumn(
            "lift",
            col("patients_both")
            / col("patients_a")
            * total_patients
            / col("patients_b"),
        )
    )


def find_frequent_itemsets(
    diagnoses: DataFrame,
    min_patients: int = MIN_SHARED_PATIENTS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return all condition sets, of any size, that meet both the ``min_patients`` and ``min_support`` thresholds."""
    conditions = materialize(
        patient_conditions(diagnoses).select("categories"), "patient-conditions"
    )
    total_patients = conditions.count()
    min_count = max(min_patients, math.ceil(min_support * total_patients))
    if total_patients < min_count:
        return small_table(diagnoses.sparkSession, _FREQUENT_ITEMSET_SCHEMA)

    # FP-growth rounds its minimum count up; subtract 0.5 so floating-point error cannot raise it by one.
    model = FPGrowth(
        itemsCol="categories", minSupport=(min_count - 0.5) / total_patients
    ).fit(conditions)
    return model.freqItemsets.select(
        array_join(sort_array("items"), ",").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("patient_count"),
        (col("freq") / total_patients).alias("support"),
    )
