"""Treatment pathways: the order in which patients start drugs after a diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    count_if,
    datediff,
    isnull,
    lead,
    median,
    row_number,
    sort_array,
)

from carestrata.clinical.medications import get_valid_drug_orders
from carestrata.functions.nulls import not_null
from carestrata.operators.joins import join_skewed

COMBINATION_SEPARATOR = " + "
THEN = " > "


def build_treatment_steps(diagnoses: DataFrame, medications: DataFrame) -> DataFrame:
    """Group each patient's newly started drugs into one ``step`` per ``days`` offset from cohort entry.

    Cohort entry is the patient's earliest date in ``diagnoses``. Drugs first started before entry are excluded.
    Map-side aggregation reduces orders to one row per patient and drug, so refills add little shuffle cost.
    """
    diagnoses_by_patient = diagnoses.filter(
        not_null("patient_id", "diagnosis_date")
    ).groupBy("patient_id")
    drug_starts = (
        get_valid_drug_orders(medications)
        .groupBy("patient_id", "drug")
        .agg(F.min("start_date").alias("started"))
    )
    return (
        join_skewed(
            drug_starts,
            diagnoses_by_patient.agg(F.min("diagnosis_date").alias("entered")),
            ["patient_id"],
        )
        .filter("started >= entered")
        .groupBy("patient_id", datediff("started", "entered").alias("days"))
        .agg(
            array_join(sort_array(collect_list("drug")), COMBINATION_SEPARATOR).alias(
                "step"
            )
        )
    )


def build_pathway_tree(steps: DataFrame) -> DataFrame:
    """For each pathway prefix, count the patients who reach it or end there, and compute the median days to reach it.

    A patient has at most one step per day, and the median stores one count per distinct ``days`` value, so both the
    window partitions and the median's aggregation buffer are bounded by the date range.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("days")
    prefixes = steps.select(
        array_join(collect_list("step").over(patient_window), THEN).alias("pathway"),
        row_number().over(patient_window).alias("step_count"),
        isnull(lead("days").over(patient_window)).alias("is_last"),
        "days",
    )
    return prefixes.groupBy("pathway", "step_count").agg(
        count("*").alias("patient_count"),
        count_if("is_last").alias("ended_count"),
        median("days").alias("median_days"),
    )
