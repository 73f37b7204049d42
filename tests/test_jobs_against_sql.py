"""Compare every job that has a SQL equivalent against DuckDB, and check that its physical plan scales."""

import re

import pytest

from carestrata.cli import get_jobs
from tests.support import get_executed_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"Window \[.*\n(.*(Sort|ShuffleQueryStage).*\n)*.*Exchange SinglePartition"
)


def test_plan_check_detects_unpartitioned_window(spark):
    numbered_df = spark.range(9, numPartitions=3).selectExpr(
        "row_number() OVER (ORDER BY id)"
    )
    assert UNPARTITIONED_WINDOW_PATTERN.search(get_executed_plan(numbered_df))
