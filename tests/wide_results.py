"""Materialized synthetic lab results with rows wide enough for tests to detect a full shuffle."""

from carestrata.feeds import LAB_RESULTS
from carestrata.operators.reshape import add_missing_columns
from carestrata.workspace import materialize

NUM_ROWS = 4000
NUM_REPEATS = 10
PAYLOAD_BYTES = NUM_ROWS * 512


def wide_results(spark):
    """Build and materialize wide lab results with duplicate IDs.

    The last ``NUM_REPEATS`` rows reuse the first rows' IDs (one of which is null) with a different physician.
    """
    payload = ", ".join(f"sha2(concat(id, '{salt}'), 512)" for salt in "abcd")
    df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS ingest_seq",
        f"concat('L', nullif(id % {NUM_ROWS - NUM_REPEATS}, 0)) AS lab_result_id",
        "concat(' p', nullif(id % 100, 0)) AS patient_ref",
        f"concat({payload}) AS ordering_physician",
    )
    return materialize(add_missing_columns(df, LAB_RESULTS.schema), "wide-results")
