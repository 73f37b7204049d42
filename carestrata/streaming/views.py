"""Incrementally maintained cleaned tables and derived views that match the batch pipeline's output.

Deduplication keeps the first row for each id even if it arrives after a redelivery, so an incoming row can retract
a stored one. Rows are therefore stored in tables rather than in per-key state, which lets Spark distribute even a
heavily skewed patient across many tasks.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from carestrata.clinical import cleaning
from carestrata.clinical.anomalies import conflicting_orders
from carestrata.clinical.cohorts import find_high_risk_patients, is_diabetic_reading
from carestrata.clinical.medications import is_active
from carestrata.clinical.patients import flag_orphans
from carestrata.feeds import (
    DIAGNOSES,
    LAB_RESULTS,
    MEDICATIONS,
    RECEIVED_AT,
    SEQ,
    VARIANTS,
)
from carestrata.functions.codes import is_pathogenic
from carestrata.functions.nulls import not_null
from carestrata.lake.merge import MergeTable
from carestrata.operators.reshape import union_all
from carestrata.streaming.job import StreamJob
from carestrata.workspace import cached, materialize, small_table


class DeduplicationJob(StreamJob):
    """Deduplicates the input into the ``rows`` table, keeping the first row for each ``key``."""

    key: ClassVar[tuple[str, ...]]

    @abstractmethod
    def prepare(self, *raw_dfs: DataFrame) -> DataFrame:
        """Apply row-level cleaning to the inputs and select the data the job needs."""

    def enrich(self, batch_df: DataFrame) -> DataFrame:
        """Enrich a prepared micro-batch with columns that depend on other rows or tables."""
        return batch_df

    @cached_property
    def rows(self) -> MergeTable:
        empty_df = self.prepare(
            *[small_table(self.spark, schema) for schema in self.inputs.values()]
        )
        return MergeTable(
            self.spark, f"{self.folder}/rows", self.enrich(empty_df).schema, self.key[0]
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self.prepare(*streams).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.upsert(
            self.enrich(batch_df), self.key, keep="first", version=batch_id
        )

    def result(self) -> DataFrame:
        return self.rows.read()


class PatientViewJob(DeduplicationJob):
    """Also maintains a per-patient ``view`` table, recomputing only patients with inserted or deleted rows.

    Relevant rows are copied to the ``evidence`` table, keyed by patient, to support per-patient reads.
    """

    def matters(self) -> Column:
        """Return a predicate that selects the rows that can affect the view."""
        return lit(True)

    @abstractmethod
    def derive(self, df: DataFrame) -> DataFrame:
        """Compute the view for the patients in ``df``."""

    @cached_property
    def evidence(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/evidence", self.rows.schema, "patient_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        # Read changes from the tables so that they are not lost if the job restarts between two merges.
        is_relevant = self.matters() & not_null("patient_id")
        self.evidence.follow(
            self.rows, ["patient_id", *self.key], lambda df: df.filter(is_relevant)
        )
        with cached(
            self.evidence.changed_rows(batch_id - 1, batch_id)
            .select("patient_id")
            .distinct()
        ) as affected_ids:
            recomputed_df = self.derive(self.evidence.read_groups(affected_ids))
            view = MergeTable(
                self.spark, f"{self.folder}/view", recomputed_df.schema, "patient_id"
            )
            view.replace(affected_ids, recomputed_df, batch_id)

    def result(self) -> DataFrame:
        view = MergeTable.open(self.spark, f"{self.folder}/view")
        return view.read() if view.version() >= 0 else self.derive(self.evidence.read())


class RefinedDiagnoses(DeduplicationJob):
    """Cleans and deduplicates diagnoses, and flags orphan records against a static patient table."""

    inputs = {DIAGNOSES.name: DIAGNOSES.schema}
    key = (DIAGNOSES.key,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patients: DataFrame,
        *,
        inbox: str | None = None,
    ):
        super().__init__(spark, folder, inbox=inbox)
        self.patients = patients

    def prepare(self, diagnoses: DataFrame) -> DataFrame:
        return cleaning.DIAGNOSIS_CLEANER.standardise(diagnoses).drop(RECEIVED_AT)

    def enrich(self, batch_df: DataFrame) -> DataFrame:
        return flag_orphans(batch_df, self.patients)


class MedicationConflicts(PatientViewJob):
    """Tracks conflicting medication orders. A late order between two consecutive orders retracts their conflict."""

    inputs = {MEDICATIONS.name: MEDICATIONS.schema}
    key = (MEDICATIONS.key,)

    def prepare(self, orders: DataFrame) -> DataFrame:
        return cleaning.MEDICATION_CLEANER.standardise(orders).select(
            SEQ,
            "medication_id",
            "patient_id",
            "medication_name",
            "start_date",
            "end_date",
            "status",
        )

    def matters(self) -> Column:
        return is_active()

    def derive(self, df: DataFrame) -> DataFrame:
        return conflicting_orders(df)


class HighRiskCohort(PatientViewJob):
    """Maintains the high-risk cohort from lab results and variant calls that may arrive in any order, with any delay.

    Every record id is stored for deduplication, but values are retained only for records that qualify as evidence.
    """

    inputs = {LAB_RESULTS.name: LAB_RESULTS.schema, VARIANTS.name: VARIANTS.schema}
    key = ("record_id", "dataset")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patients: DataFrame,
        *,
        inbox: str | None = None,
    ):
        super().__init__(spark, folder, inbox=inbox)
        self.patients = materialize(
            patients.select("patient_id", "sex", "age_years", "site_id"), "demographics"
        )

    def prepare(self, lab_results: DataFrame, variant_calls: DataFrame) -> DataFrame:
        def extract_evidence(
            cleaner: cleaning.Cleaner, df: DataFrame, is_evidence: Column, *columns: str
        ) -> DataFrame:
            return cleaner.standardise(df).select(
                lit(cleaner.feed.name).alias("dataset"),
                col(cleaner.feed.key).alias("record_id"),
                SEQ,
                *[
                    when(is_evidence, col(name)).alias(name)
                    for name in ("patient_id", *columns)
                ],
            )

        is_carrier_call = expr(cleaning.VARIANT_CLEANER.reliability()) & is_pathogenic()
        return union_all(
            [
                extract_evidence(
                    cleaning.LAB_CLEANER,
                    lab_results,
                    is_diabetic_reading(),
                    "test_name",
                    "test_value",
                ),
                extract_evidence(
                    cleaning.VARIANT_CLEANER,
                    variant_calls,
                    is_carrier_call,
                    "clinical_significance",
                ),
            ]
        )

    def derive(self, df: DataFrame) -> DataFrame:
        return find_high_risk_patients(
            df, df.withColumnRenamed("record_id", VARIANTS.key), self.patients
        )
