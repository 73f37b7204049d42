"""Names, schemas and file formats of the lake's seven source feeds and three lookup tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from carestrata.functions.quoting import identifier

SEQ = "ingest_seq"
"""A row's unique, non-null sequence number within its feed. The "first" row is the one with the lowest value."""

RECEIVED_AT = "received_at"
SOURCE_FILE = "_source_file"
ORPHAN_FLAG = "orphan_record"


def _build_struct(*fields: str | tuple[str, DataType]) -> StructType:
    """Build a struct type from names or ``(name, type)`` pairs. Fields without a type default to string."""
    typed_fields = [
        (spec, StringType()) if isinstance(spec, str) else spec for spec in fields
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_fields]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A source dataset delivered by the sites.

    Attributes:
        name: the table name, which is also the file name without its extension.
        file_format: the format of the source files.
        fields: the stored record schema. The first field is the record key.
        required: source field names that must be present, or the delivery is rejected.
        date_columns: the flattened columns that hold date strings.
        fields_in_files: the record schema with source field names, if they differ from the stored names.
        flat_paths: for nested records, a mapping from flattened column name to stored field path.
        aliases: a mapping from alternative field names used by some sites to their canonical names.
    """

    name: str
    file_format: Literal["csv", "json", "parquet"]
    fields: StructType
    required: tuple[str, ...]
    date_columns: tuple[str, ...]
    fields_in_files: StructType | None = None
    flat_paths: Mapping[str, str] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.fields.names[0]

    @property
    def file_fields(self) -> StructType:
        return self.fields_in_files or self.fields

    @property
    def schema(self) -> StructType:
        """The stored table schema: ingest sequence number, record fields and arrival timestamp."""
        return _with_ingest_fields(self.fields)

    @property
    def file_schema(self) -> StructType:
        """``schema`` with the field names used in the source files."""
        return _with_ingest_fields(self.file_fields)

    def flatten(self, df: DataFrame) -> DataFrame:
        """Flatten nested record fields. Columns outside the record schema are preserved and placed first."""
        if not self.flat_paths:
            return df
        extra_columns = [
            identifier(name) for name in df.columns if name not in self.fields.names
        ]
        return df.select(
            *extra_columns,
            *[col(path).alias(name) for name, path in self.flat_paths.items()],
        )


def _with_ingest_fields(record_schema: StructType) -> StructType:
    return StructType(
        [
            StructField(SEQ, LongType()),
            *record_schema,
            StructField(RECEIVED_AT, TimestampNTZType()),
        ]
    )


ALPHA_PATIENTS = Feed(
    name="site_alpha_patients",
    file_format="csv",
    fields=_build_struct(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "sex",
        "blood_group",
        "admission_dt",
        "discharge_dt",
        "contact_phone",
        "contact_email",
        "site",
    ),
    required=("patient_id", "date_of_birth", "sex", "admission_dt", "discharge_dt"),
    date_columns=("date_of_birth", "admission_dt", "discharge_dt"),
)

BETA_PATIENTS = Feed(
    name="site_beta_patients",
    file_format="json",
    fields=_build_struct(
        "patient_id",
        ("patient_name", _build_struct("given", "family")),
        "birth_date",
        "gender",
        "blood_type",
        ("encounter", _build_struct("admission_date", "discharge_date", "facility")),
        ("contact", _build_struct("phone", "email")),
    ),
    required=("patientID",),
    date_columns=("date_of_birth", "admission_dt", "discharge_dt"),
    fields_in_files=_build_struct(
        "patientID",
        ("name", _build_struct("given", "family")),
        "birthDate",
        "gender",
        "bloodType",
        ("encounter", _build_struct("admissionDate", "dischargeDate", "facility")),
        ("contact", _build_struct("phone", "email")),
    ),
    flat_paths={
        "patient_id": "patient_id",
        "first_name": "patient_name.given",
        "last_name": "patient_name.family",
        "date_of_birth": "birth_date",
        "sex": "gender",
        "blood_group": "blood_type",
        "admission_dt": "encounter.admission_date",
        "discharge_dt": "encounter.discharge_date",
        "contact_phone": "contact.phone",
        "contact_email": "contact.email",
        "site": "encounter.facility",
    },
)

LAB_RESULTS = Feed(
    name="site_gamma_lab_results",
    file_format="parquet",
    fields=_build_struct(
        "lab_result_id",
        "patient_ref",
        "test_name",
        ("test_value", DoubleType()),
        "test_unit",
        "collection_date",
        "ordering_physician",
        "site_name",
    ),
    required=(
        "lab_result_id",
        "patient_ref",
        "test_name",
        "test_value",
        "collection_date",
    ),
    date_columns=("collection_date",),
)

DIAGNOSES = Feed(
    name="diagnoses_icd10",
    file_format="csv",
    fields=_build_struct(
        "diagnosis_id",
        "patient_id",
        "icd10_code",
        "description",
        "diagnosis_date",
        "diagnosing_physician",
        "is_primary",
        "notes",
        "severity",
        "status",
    ),
    required=("diagnosis_id", "patient_id", "icd10_code", "diagnosis_date"),
    date_columns=("diagnosis_date",),
)

MEDICATIONS = Feed(
    name="medications_log",
    file_format="json",
    fields=_build_struct(
        "medication_id",
        "patient_id",
        "medication_name",
        "dosage",
        "route",
        "frequency",
        "start_date",
        "end_date",
        "prescribing_physician",
        "status",
    ),
    required=("medication_id", "patient_id", "medication_name", "start_date"),
    date_columns=("start_date", "end_date"),
)

CLINICAL_NOTES = Feed(
    name="clinical_notes_metadata",
    file_format="csv",
    fields=_build_struct(
        "note_id",
        "patient_id",
        "note_category",
        "expected_category",
        "note_date",
        "author",
        "word_count",
        "is_addendum",
    ),
    required=("note_id", "patient_id", "note_category", "note_date"),
    date_columns=("note_date",),
)

VARIANTS = Feed(
    name="genomics_variants",
    file_format="parquet",
    fields=_build_struct(
        "variant_id",
        "patient_ref",
        "gene",
        "chromosome",
        ("base_position", LongType()),
        "ref_allele",
        "alt_allele",
        "variant_type",
        ("allele_frequency", DoubleType()),
        "read_depth",
        "clinical_significance",
        "sample_date",
        "sequencing_platform",
    ),
    required=(
        "variant_id",
        "patient_ref",
        "gene",
        "allele_frequency",
        "read_depth",
        "clinical_significance",
        "sample_date",
    ),
    date_columns=("sample_date",),
    aliases={"position": "base_position"},
)

FEEDS = (
    ALPHA_PATIENTS,
    BETA_PATIENTS,
    LAB_RESULTS,
    DIAGNOSES,
    MEDICATIONS,
    CLINICAL_NOTES,
    VARIANTS,
)


@dataclass(frozen=True, eq=False)
class Lookup:
    """A small table of clinical reference data.

    A JSON lookup is a single object keyed by the first column, with the other columns as values. A CSV lookup
    is ordered, and its first column is the line number, which is not stored in the file.
    """

    name: str
    file_format: Literal["csv", "json"]
    schema: StructType


LAB_RANGES = Lookup(
    "lab_test_ranges",
    "json",
    _build_struct(
        "test_name",
        "unit",
        ("normal_low", DoubleType()),
        ("normal_high", DoubleType()),
        ("critical_low", DoubleType()),
        ("critical_high", DoubleType()),
    ),
)

GENES = Lookup(
    "gene_reference",
    "json",
    _build_struct(
        "gene",
        "full_name",
        ("associated_cancers", ArrayType(StringType())),
        "chromosome",
    ),
)

CHAPTERS = Lookup(
    "icd10_chapters",
    "csv",
    _build_struct(("line_no", LongType()), "code_range", "chapter_name"),
)

LOOKUPS = (LAB_RANGES, GENES, CHAPTERS)

INBOUND_FILES = "inbound_files"
INBOUND_SCHEMA = _build_struct(
    "file_path", "dataset", (RECEIVED_AT, TimestampNTZType()), "file_text"
)
"""Schema of the inbound text file backlog: one row per file, including its full contents."""


class LookupSource(Protocol):
    """A source of lookup tables."""

    def lookup(self, lookup: Lookup) -> DataFrame: ...


class FeedSource(LookupSource, Protocol):
    """A source of raw feeds and lookup tables."""

    def feed(self, feed: Feed) -> DataFrame: ...

    def numbers_rows(self, feed: Feed) -> bool:
        """Return whether ``ingest_seq`` is assigned by the sender and therefore continues across deliveries."""
