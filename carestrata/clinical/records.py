"""The cleaned data model: a patient table and five fact tables that reference it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from carestrata import feeds
from carestrata.clinical import cleaning
from carestrata.clinical.patients import union_sites
from carestrata.feeds import RECEIVED_AT, SEQ, FeedSource
from carestrata.functions.codes import is_pathogenic, is_type_2_diabetes
from carestrata.functions.nulls import not_null
from carestrata.operators.dedup import deduplicate
from carestrata.operators.reshape import union_all


@dataclass(frozen=True)
class FactTable:
    """Definition of a cleaned table of dated patient records."""

    name: str
    cleaner: cleaning.Cleaner
    event_date: str
    partition_by: tuple[str, ...] = ()


LAB_FACTS = FactTable(
    "lab_results", cleaning.LAB_CLEANER, "collection_date", partition_by=("test_name",)
)
DIAGNOSIS_FACTS = FactTable("diagnoses", cleaning.DIAGNOSIS_CLEANER, "diagnosis_date")
MEDICATION_FACTS = FactTable("medications", cleaning.MEDICATION_CLEANER, "start_date")
NOTE_FACTS = FactTable("clinical_notes", cleaning.NOTE_CLEANER, "note_date")
VARIANT_FACTS = FactTable("genomics_reliable", cleaning.VARIANT_CLEANER, "sample_date")
FACT_TABLES = (LAB_FACTS, DIAGNOSIS_FACTS, MEDICATION_FACTS, NOTE_FACTS, VARIANT_FACTS)


class CleanRecords:
    """Exposes a source's raw feeds as cleaned, lazily evaluated DataFrames. Ages are computed as of ``as_of``."""

    def __init__(self, source: FeedSource, as_of: date):
        self.source = source
        self.as_of = as_of

    def cleaned(self, cleaner: cleaning.Cleaner) -> DataFrame:
        return cleaner.clean(self.source.feed(cleaner.feed))

    @cached_property
    def registrations(self) -> DataFrame:
        """Cleaned rows from all patient feeds, with their sequence numbers and arrival timestamps."""
        return union_all(
            cleaner.accepted(self.source.feed(cleaner.feed))
            for cleaner in cleaning.PATIENT_CLEANERS
        )

    @cached_property
    def patients(self) -> DataFrame:
        return union_sites([self.registrations], self.as_of)

    @cached_property
    def patient_ids(self) -> DataFrame:
        """The ids in ``patients``, including duplicates. Skips full cleaning, which would keep a row for every id."""
        return union_all(
            self.source.feed(cleaner.feed).select(
                cleaner.tidy_text(cleaner.feed.key).alias("patient_id")
            )
            for cleaner in cleaning.PATIENT_CLEANERS
        )

    @cached_property
    def lab_results(self) -> DataFrame:
        return self.cleaned(cleaning.LAB_CLEANER)

    def results_of(self, *tests: str) -> DataFrame:
        """Return ``lab_results`` filtered to a small set of tests."""
        return cleaning.LAB_CLEANER.clean_where(
            self.source.feed(feeds.LAB_RESULTS), col("test_name").isin(*tests)
        )

    def measurements(self, dated_tests: Sequence[str]) -> DataFrame:
        """Return non-null test and value pairs from ``lab_results``, with patient and date only for ``dated_tests``."""
        is_dated = col("test_name").isin(*dated_tests)
        patient_date_columns = [
            when(is_dated, col(name)).alias(name)
            for name in ("patient_id", "collection_date")
        ]
        results = cleaning.LAB_CLEANER.standardise(self.source.feed(feeds.LAB_RESULTS))
        projected = results.select(
            feeds.LAB_RESULTS.key, SEQ, "test_name", "test_value", *patient_date_columns
        )
        deduplicated = deduplicate(projected, [feeds.LAB_RESULTS.key], [SEQ])
        return deduplicated.filter(not_null("test_name", "test_value")).drop(
            feeds.LAB_RESULTS.key
        )

    def selected(
        self, cleaner: cleaning.Cleaner, selector: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the small subset of cleaned rows matched by ``selector``, without shuffling the other rows' values."""
        return cleaner.clean_selection(self.source.feed(cleaner.feed), selector)

    @cached_property
    def type_2_diabetes_diagnoses(self) -> DataFrame:
        return cleaning.DIAGNOSIS_CLEANER.clean_where(
            self.source.feed(feeds.DIAGNOSES), is_type_2_diabetes()
        )

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.cleaned(cleaning.DIAGNOSIS_CLEANER)

    @cached_property
    def medications(self) -> DataFrame:
        return self.cleaned(cleaning.MEDICATION_CLEANER)

    @cached_property
    def notes(self) -> DataFrame:
        return self.cleaned(cleaning.NOTE_CLEANER)

    @cached_property
    def variants(self) -> DataFrame:
        return self.cleaned(cleaning.VARIANT_CLEANER)

    @cached_property
    def pathogenic_variants(self) -> DataFrame:
        return cleaning.VARIANT_CLEANER.clean_where(
            self.source.feed(feeds.VARIANTS), is_pathogenic()
        )

    @cached_property
    def events(self) -> DataFrame:
        """The union of the five fact tables, projected to a common event schema."""
        return union_all(
            table.cleaner.accepted(self.source.feed(table.cleaner.feed)).select(
                lit(table.name).alias("table_name"),
                SEQ,
                col(table.cleaner.feed.key).alias("record_id"),
                "patient_id",
                col(table.event_date).alias("event_date"),
                RECEIVED_AT,
            )
            for table in FACT_TABLES
        )

    @cached_property
    def quality_counters(self) -> DataFrame:
        """Data quality counters from all cleaners, as rows of ``dataset``, ``metric`` and ``value``."""
        return union_all(
            cleaner.counters(self.source.feed(cleaner.feed))
            for cleaner in cleaning.CLEANERS
        )

    @cached_property
    def lab_ranges(self) -> DataFrame:
        return self.source.lookup(feeds.LAB_RANGES)

    @cached_property
    def genes(self) -> DataFrame:
        return self.source.lookup(feeds.GENES)

    @cached_property
    def chapters(self) -> DataFrame:
        return self.source.lookup(feeds.CHAPTERS)
