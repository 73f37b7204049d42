"""Tests for counters collected during a write. Task failures are simulated."""

import subprocess
import sys

import pytest
from pyspark.sql.functions import desc

from carestrata import feeds
from carestrata.clinical.cleaning import LAB_CLEANER
from carestrata.models.classifier import with_score
from carestrata.operators.tally import Tally
from carestrata.sources.tables import TableFolder
from tests.support import assert_same_rows, get_executed_plan

# Runs in a subprocess because the shared test session does not allow task retries.
TASK_RETRY_SCRIPT = """
from pyspark import TaskContext
from carestrata.operators.tally import Tally
from carestrata.session import build_session

def fail_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError

tally = Tally(build_session("local[2,2]").range(1000), {"rows": "1"})
tally.rows.mapInArrow(fail_once, "id long").repartition(2).write.format("noop").mode("overwrite").save()
print(tally.totals())
"""


def write(rows):
    rows.write.format("noop").mode("overwrite").save()


def test_totals_do_not_trigger_extra_spark_job(spark):
    tally = Tally(
        spark.range(1000, numPartitions=7).toDF("_serial"),
        {"rows": "1", "even": "_serial % 2 = 0"},
    )
    write(tally.rows.repartition(3))
    job_ids_before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    assert tally.totals() == {"rows": 1000, "even": 500}
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= job_ids_before
    assert tally.rows.columns == ["_serial"]


def test_recomputed_tasks_are_counted_once(spark):
    tally = Tally(spark.range(1000, numPartitions=7), {"rows": "1"})
    # A sort runs all upstream tasks an extra time to sample its range partition boundaries.
    write(tally.rows.orderBy(desc("id")))
    assert tally.totals() == {"rows": 1000}


def test_retried_tasks_are_counted_once(pytestconfig):
    result = subprocess.run(
        [sys.executable, "-c", TASK_RETRY_SCRIPT],
        cwd=pytestconfig.rootpath,
        capture_output=True,
        text=True,
    )
    assert result.stdout.strip().endswith("{'rows': 1000}")


@pytest.mark.parametrize("size", [0, 10])
def test_totals_are_correct_when_optimizer_prunes_counted_step(spark, size):
    tally = Tally(spark.range(size), {"rows": "1"})
    write(tally.rows.filter("id < 0").repartition(2, "id").join(spark.range(5), "id"))
    assert tally.totals() == {"rows": size}


def test_clean_and_count_uses_one_scan_and_one_shuffle(spark, small_tables):
    raw_df = TableFolder(spark, small_tables).feed(feeds.LAB_RESULTS)
    cleaned = LAB_CLEANER.clean_and_count(raw_df)
    plan = get_executed_plan(cleaned.rows).partition("Initial Plan")[0]
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Aggregate")
    ] == [1, 1, 0]
    assert cleaned.rows.inputFiles() == raw_df.inputFiles()
    assert_same_rows(cleaned.counters(), LAB_CLEANER.counters(raw_df).collect())


def test_classifier_scores_after_counters_are_used_in_same_session(spark):
    write(Tally(spark.range(1), {"rows": "1"}).rows)
    train_df = spark.range(4).selectExpr(
        "array(string(id % 2)) AS tokens", "id % 2 = 1 AS label", "'train' AS split"
    )
    assert all(
        (row.score > 0.5) == row.label
        for row in with_score(train_df, "score").collect()
    )
