"""Cleaning rules and data quality metrics for each feed.

Every feed goes through the same steps: normalise text, cast column types, correct invalid values, deduplicate
by keeping the first row per key, and drop unreliable rows. Subclasses define the feed-specific rules. Columns
without a rule pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from carestrata import feeds
from carestrata.feeds import RECEIVED_AT, SEQ, SOURCE_FILE, Feed
from carestrata.functions.codes import standard_icd10, standardize_sex
from carestrata.functions.dates import null_if_before_start, parse_feed_date
from carestrata.functions.numbers import nan_as_null, parse_number
from carestrata.functions.quoting import identifier
from carestrata.functions.text import (
    empty_as_null,
    normalize_text,
    missing_as_null,
    trim_whitespace,
)
from carestrata.operators.dedup import (
    deduplicate_selection,
    deduplicate,
    deduplicate_wide_rows,
)
from carestrata.operators.tally import Tally
from carestrata.workspace import small_table

MIN_READ_DEPTH = 20
"""Conventional minimum coverage for a reliable variant call."""

_PROVENANCE_COLUMNS = (SOURCE_FILE, "file_path")


class ObservedTable(NamedTuple):
    """A cleaned table that collects data quality metrics as it is written."""

    rows: DataFrame
    dataset: str
    of_all_rows: Tally
    of_first_rows: Tally

    def counters(self) -> DataFrame:
        """Return the same metrics as ``Cleaner.counters``. Call after one action has consumed all of ``rows``."""
        totals = self.of_all_rows.totals() | self.of_first_rows.totals()
        totals["duplicates_removed"] = totals["rows_in"] - totals.pop("ids")
        metric_rows = [
            (self.dataset, metric, value) for metric, value in totals.items()
        ]
        return small_table(
            self.rows.sparkSession,
            "dataset string, metric string, value long",
            metric_rows,
        )


class Cleaner:
    """Base class with the cleaning steps shared by all feeds."""

    def __init__(self, feed: Feed):
        self.feed = feed

    def tidy(self, raw_df: DataFrame) -> DataFrame:
        """Flatten columns and standardise their names. CSV and JSON strings are trimmed; Parquet strings are not."""
        flat_df = self.feed.flatten(raw_df).withColumnRenamed(
            "patient_ref", "patient_id"
        )
        if self.feed.file_format == "parquet":
            return flat_df
        string_columns = [
            name
            for name, dtype in flat_df.dtypes
            if dtype == "string" and name not in _PROVENANCE_COLUMNS
        ]
        return flat_df.withColumns(
            {name: self.tidy_text(name) for name in string_columns}
        )

    def tidy_text(self, column: str) -> Column:
        """Return the expression that ``tidy`` applies to a string column."""
        if self.feed.file_format == "parquet":
            return col(column)
        return trim_whitespace(
            missing_as_null(column)
            if self.feed.file_format == "csv"
            else identifier(column)
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Apply ``tidy`` and cast date and numeric columns, which may arrive as strings or already typed."""
        df = self.tidy(raw_df)
        is_string = {name: dtype == "string" for name, dtype in df.dtypes}
        date_casts = {
            name: parse_feed_date(name) if is_string[name] else to_date(name)
            for name in self.feed.date_columns
        }
        numeric_casts = {
            name: (
                parse_number(trim_whitespace(name))
                if is_string[name]
                else nan_as_null(col(name).cast("double"))
            )
            for name in self.number_columns()
        }
        return df.withColumns(date_casts | numeric_casts)

    def standardise(self, raw_df: DataFrame) -> DataFrame:
        """Clean the values of every raw row. This is stateless, so it also works on streaming DataFrames."""
        return self.typed(raw_df).withColumns(self.repairs())

    def first_rows(self, raw_df: DataFrame) -> DataFrame:
        """Keep the first standardised row per key. Later rows count as duplicates even if their values differ."""
        return deduplicate(self.standardise(raw_df), [self.feed.key], [SEQ])

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the cleaned table, including the arrival timestamp if the feed has one."""
        return self.first_rows(raw_df).filter(self.reliability())

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the cleaned table without the arrival timestamp."""
        return self.accepted(raw_df).drop(RECEIVED_AT)

    def clean_stored(self, raw_df: DataFrame) -> DataFrame:
        """Clean a stored feed table, shuffling only duplicates. Intended for jobs that need every column."""
        df = self.standardise(raw_df).drop(RECEIVED_AT)
        return deduplicate_wide_rows(df, [self.feed.key], [SEQ]).filter(
            self.reliability()
        )

    def clean_where(self, raw_df: DataFrame, condition: Column) -> DataFrame:
        """Return cleaned rows matching ``condition``. Shuffles less than filtering ``clean`` when few rows match."""
        return self.clean_selection(raw_df, lambda df: df.filter(condition))

    def clean_selection(
        self, raw_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like ``clean_where``, for any ``filter_fn`` that evaluates rows independently, such as a lookup join."""
        df = self.standardise(raw_df).drop(RECEIVED_AT)
        filtered_df = filter_fn(df.filter(self.reliability())).select(
            *map(identifier, df.columns)
        )
        return deduplicate_selection(filtered_df, df, self.feed.key, SEQ)

    def counters(self, raw_df: DataFrame) -> DataFrame:
        """Compute the data quality metrics for ``clean`` as rows of ``dataset``, ``metric`` and ``value``.

        Issues are counted on the first row per key. Only the key and a few flags are shuffled.
        """
        metrics = {"rows_out": self.reliability(), **self.issues()}
        first_row_aggs = [
            f"min_by(CAST({expr} AS INT), {SEQ}) AS {name}"
            for name, expr in metrics.items()
        ]
        per_key_aggs = [
            "count(*) AS rows_in",
            "count(*) - 1 AS duplicates_removed",
            *first_row_aggs,
        ]
        per_key_df = (
            self.typed(raw_df).groupBy(self.feed.key).agg(*map(F.expr, per_key_aggs))
        )
        totals = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in per_key_df.columns
            if name != self.feed.key
        ]
        return per_key_df.agg(lit(self.feed.name).alias("dataset"), *totals).unpivot(
            "dataset", None, "metric", "value"
        )

    def clean_and_count(
        self, raw_df: DataFrame, shuffle_duplicates_only: bool = False
    ) -> ObservedTable:
        """Clean the feed and collect metrics during the write, with one scan, one shuffle and no materialisation.

        ``shuffle_duplicates_only`` trades extra scans for a smaller shuffle, which suits feeds that are cheap to read.
        """
        typed_df = self.typed(raw_df).drop(RECEIVED_AT)
        input_metrics = Tally(typed_df, {"rows_in": "1"})
        if shuffle_duplicates_only:
            deduped_df = deduplicate_wide_rows(
                typed_df, [self.feed.key], [SEQ], observed=input_metrics.rows
            )
        else:
            deduped_df = deduplicate(input_metrics.rows, [self.feed.key], [SEQ])
        deduped_metrics = Tally(
            deduped_df, {"ids": "1", "rows_out": self.reliability(), **self.issues()}
        )
        cleaned_df = deduped_metrics.rows.withColumns(self.repairs()).filter(
            self.reliability()
        )
        return ObservedTable(cleaned_df, self.feed.name, input_metrics, deduped_metrics)

    def number_columns(self) -> tuple[str, ...]:
        """Return the names of the numeric measurement columns."""
        return ()

    def repairs(self) -> dict[str, Column]:
        """Return the columns to replace or add in the output of ``typed``."""
        return {}

    def reliability(self) -> str:
        """Return the SQL predicate that a deduplicated row must satisfy to be kept."""
        return "TRUE"

    def issues(self) -> dict[str, str]:
        """Map each metric name to a boolean or numeric SQL expression giving one ``typed`` row's contribution."""
        return {}


class PatientCleaner(Cleaner):
    """Cleans one site's patient registrations, each of which includes a hospital stay."""

    def __init__(self, feed: Feed, site_id: str):
        super().__init__(feed)
        self.site_id = site_id

    def repairs(self) -> dict[str, Column]:
        return {
            "discharge_dt": null_if_before_start("admission_dt", "discharge_dt"),
            "sex": standardize_sex("sex"),
            "site_id": lit(self.site_id),
        }

    def issues(self) -> dict[str, str]:
        return {
            "discharge_before_admission_nulled": "discharge_dt < admission_dt",
            "nulls_handled": "sex IS NULL",
        }


class LabCleaner(Cleaner):
    """Cleans lab results. No analyte can measure zero or less, so such values are nulled and their rows kept."""

    def number_columns(self) -> tuple[str, ...]:
        return ("test_value",)

    def repairs(self) -> dict[str, Column]:
        return {
            "test_value": F.expr("IF(test_value > 0, test_value, NULL)"),
            "test_name": empty_as_null(normalize_text("test_name")),
        }

    def issues(self) -> dict[str, str]:
        return {
            "negative_test_values_nulled": "test_value <= 0",
            "nulls_handled": "test_value IS NULL OR test_value <= 0",
        }


class DiagnosisCleaner(Cleaner):
    """Cleans diagnoses. ICD-10 codes are standardised but not validated."""

    def repairs(self) -> dict[str, Column]:
        return {"icd10_code": standard_icd10("icd10_code")}

    def issues(self) -> dict[str, str]:
        return {"nulls_handled": _null_count_sql("patient_id", "icd10_code")}


class MedicationCleaner(Cleaner):
    """Cleans medication orders."""

    def repairs(self) -> dict[str, Column]:
        return {"end_date": null_if_before_start("start_date", "end_date")}

    def issues(self) -> dict[str, str]:
        return {
            "end_before_start_nulled": "end_date < start_date",
            "nulls_handled": "medication_name IS NULL OR patient_id IS NULL",
        }


class NoteCleaner(Cleaner):
    """Cleans clinical note metadata."""

    def issues(self) -> dict[str, str]:
        return {"nulls_handled": "patient_id IS NULL OR note_category IS NULL"}


class VariantCleaner(Cleaner):
    """Cleans variant calls. This is the only cleaner that drops rows other than duplicates."""

    def __init__(self, feed: Feed, min_read_depth: int = MIN_READ_DEPTH):
        super().__init__(feed)
        self.min_read_depth = min_read_depth

    def number_columns(self) -> tuple[str, ...]:
        return ("allele_frequency", "read_depth")

    def faults(self) -> dict[str, str]:
        """Return a SQL predicate for each rejection reason. Several may be true at once; none evaluates to null."""
        return {
            "low_depth": f"(read_depth < {self.min_read_depth:d}) IS TRUE",
            "invalid_frequency": "(allele_frequency <= 0 OR allele_frequency > 1) IS TRUE",
            "missing_significance": r"(clinical_significance RLIKE r'(?U)\S') IS NOT TRUE",
            "missing_number": "read_depth IS NULL OR allele_frequency IS NULL",
        }

    def reliability(self) -> str:
        return f"NOT ({' OR '.join(self.faults().values())})"

    def issues(self) -> dict[str, str]:
        rejection_rules = self.faults()
        return {
            "low_read_depth_filtered": rejection_rules["low_depth"],
            "invalid_allele_frequency_filtered": rejection_rules["invalid_frequency"],
            "missing_clinical_significance_filtered": rejection_rules[
                "missing_significance"
            ],
            "unreliable_calls_filtered": f"NOT {self.reliability()}",
            "reliable_calls_retained": self.reliability(),
            "nulls_handled": _null_count_sql("read_depth", "allele_frequency"),
        }

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the deduplicated rows that ``clean`` drops as unreliable, with a flag for each rejection reason."""
        flags = [f"{condition} AS {name}" for name, condition in self.faults().items()]
        return (
            self.first_rows(raw_df)
            .filter(f"NOT {self.reliability()}")
            .selectExpr(
                SEQ,
                "variant_id",
                "patient_id",
                "read_depth",
                "allele_frequency",
                *flags,
            )
        )


def _null_count_sql(*columns: str) -> str:
    return " + ".join(f"CAST({column} IS NULL AS INT)" for column in columns)


ALPHA_CLEANER = PatientCleaner(feeds.ALPHA_PATIENTS, "ALPHA")
BETA_CLEANER = PatientCleaner(feeds.BETA_PATIENTS, "BETA")
LAB_CLEANER = LabCleaner(feeds.LAB_RESULTS)
DIAGNOSIS_CLEANER = DiagnosisCleaner(feeds.DIAGNOSES)
MEDICATION_CLEANER = MedicationCleaner(feeds.MEDICATIONS)
NOTE_CLEANER = NoteCleaner(feeds.CLINICAL_NOTES)
VARIANT_CLEANER = VariantCleaner(feeds.VARIANTS)

PATIENT_CLEANERS = (ALPHA_CLEANER, BETA_CLEANER)
CLEANERS = (
    *PATIENT_CLEANERS,
    LAB_CLEANER,
    DIAGNOSIS_CLEANER,
    MEDICATION_CLEANER,
    NOTE_CLEANER,
    VARIANT_CLEANER,
)
