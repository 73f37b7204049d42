"""Tests for incremental upserts into stored tables. The failure case is synthetic."""

import pytest
from pyspark.sql.types import StructType

from carestrata import feeds
from carestrata.clinical.cleaning import PATIENT_CLEANERS
from carestrata.clinical.patients import PATIENT_SCHEMA, union_sites
from carestrata.lake import incremental
from tests.support import assert_same_rows, create_feed_df, table

SCHEMA = "id string, part string, ingest_seq int"


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_keeps_corrected_result_only_under_new_test_name(spark, tmp_path, order):
    batches = [
        [
            {
                "ingest_seq": 1,
                "lab_result_id": "r",
                "test_name": "Old",
                "test_value": 1.0,
            },
            {"ingest_seq": 2},
        ],
        [
            {
                "ingest_seq": 3,
                "lab_result_id": "r",
                "test_name": "New",
                "test_value": -1.0,
            }
        ],
    ]
    target_table = incremental.lab_result_table(spark, tmp_path / "results")
    for batch_id in order:
        batch_df = create_feed_df(spark, feeds.LAB_RESULTS, batches[batch_id])
        incremental.merge_lab_results(
            target_table, batch_df, f"{tmp_path}/quarantine/delivery={batch_id}"
        )
    assert_same_rows(
        target_table.read().select("ingest_seq", "test_name", "test_value"),
        [(3, "new", None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("ingest_seq"), [(2,)]
    )
