"""Tests comparing the inbound backlog readers with Python's parsers. All malformed files are synthetic."""

from datetime import datetime
from functools import reduce

import pytest

from carestrata import feeds
from carestrata.plans import ingestion
from carestrata.sources import inbound
from tests.backlog import parse_backlog, parse_file
from tests.support import assert_same_rows, table

EDGE_CASE_FILES = [
    (
        "reordered",
        feeds.DIAGNOSES.name,
        '\N{BYTE ORDER MARK}notes,diagnosis_id\r\n\r\n"N/A", D1\r\na,b,c\nshort',
    ),
    ("unclosed", feeds.DIAGNOSES.name, 'diagnosis_id\nD1\n"D2\n'),
    ("blank", feeds.DIAGNOSES.name, "\n\n"),
    ("header only", feeds.DIAGNOSES.name, ",".join(feeds.DIAGNOSES.fields.names)),
    ("wrong case", feeds.ALPHA_PATIENTS.name, "Patient_ID,sex\nA1,m\n"),
    ("no records", feeds.MEDICATIONS.name, " [ ] "),
    ("empty record", feeds.MEDICATIONS.name, "[{}]"),
    ("null record", feeds.MEDICATIONS.name, '[{"medication_id": "M1"}, null]'),
    ("cut off", feeds.BETA_PATIENTS.name, '[{"patientID": "B1"}, {"patientID": "B'),
    (
        "two arrays",
        feeds.MEDICATIONS.name,
        '[{"medication_id":"a"}],"more":[{"medication_id":"b"}]',
    ),
    ("trailing junk", feeds.MEDICATIONS.name, '[{"medication_id":"a"}]} junk ]'),
    ("unknown", "invoices", "a,b\n1,2\n"),
]


def build_expected_report(files):
    return [
        (file.row["file_path"], file.row["dataset"], file.status, *file.details)
        for file in files
    ]


def test_edge_case_files_are_reported_and_parsed_or_rejected(spark):
    rows = [
        {
            "file_path": path,
            "dataset": dataset,
            "received_at": datetime(2024, 1, 1),
            "file_text": text,
        }
        for path, dataset, text in EDGE_CASE_FILES
    ]
    parsed_df = inbound.parse_files(
        inbound.distinct_files(table(spark, feeds.INBOUND_SCHEMA, rows * 2))
    )
    assert_same_rows(
        parsed_df.select(*inbound.REPORT_COLUMNS),
        build_expected_report(map(parse_file, rows)),
    )
    assert_same_rows(
        inbound.records(parsed_df, feeds.DIAGNOSES).select(
            "record_no", "diagnosis_id", "notes", "status"
        ),
        [(1, " D1", None, None), (3, None, "short", None)],
    )
    assert_same_rows(
        inbound.records(parsed_df, feeds.MEDICATIONS).select("file_path"),
        [("empty record",)],
    )
    assert_same_rows(
        inbound.extract_rejects(parsed_df).select("file_path", "record_no", "reason"),
        [
            ("reordered", 2, "too many cells"),
            ("unclosed", None, "unclosed quote"),
            ("blank", None, "no header"),
            ("null record", None, "not one JSON array of objects"),
            ("cut off", None, "not one JSON array of objects"),
            ("two arrays", None, "not one JSON array of objects"),
            ("trailing junk", None, "not one JSON array of objects"),
            ("unknown", None, "unknown dataset"),
        ],
    )


def test_backlog_schema_check_matches_python_parsers(spark, medium_tables):
    expected = build_expected_report(parse_backlog(medium_tables))
    assert_same_rows(ingestion.inbound_schema_check(spark, medium_tables), expected)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (ingestion.read_diagnosis_csv_files, feeds.DIAGNOSES),
        (ingestion.read_patient_json_files, feeds.BETA_PATIENTS),
        (ingestion.read_medication_json_files, feeds.MEDICATIONS),
    ],
    ids=["diagnoses", "patients", "medications"],
)
def test_all_backlog_records_are_ingested_or_quarantined(
    spark, medium_tables, tmp_path, job, feed
):
    def flatten(record):
        field_paths = feed.flat_paths.values() or feed.fields.names
        return [
            reduce(lambda value, name: value and value[name], path.split("."), record)
            for path in field_paths
        ]

    expected_ingested, expected_quarantined = [], []
    for file in parse_backlog(medium_tables):
        if file.row["dataset"] == feed.name:
            path, record_count = file.row["file_path"], file.details[2]
            expected_ingested += [
                (path, path.split("/")[-1], record_no, *flatten(record))
                for record_no, record in file.records.items()
            ]
            rejected_record_nos = (
                [None]
                if record_count is None
                else set(range(1, record_count + 1)) - file.records.keys()
            )
            expected_quarantined += [
                (path, record_no) for record_no in rejected_record_nos
            ]
    assert_same_rows(job(spark, medium_tables, tmp_path), expected_ingested)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{feed.name}")
    assert_same_rows(
        quarantine_df.select("file_path", "record_no"), expected_quarantined
    )
