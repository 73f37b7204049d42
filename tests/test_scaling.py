"""Cluster scalability tests: skew handling, broadcast size limits, scan pruning and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carestrata import workspace
from carestrata.clinical.patients import flag_orphans
from carestrata.feeds import LAB_RESULTS
from carestrata.operators.dedup import deduplicate
from carestrata.operators.joins import join_lookup
from carestrata.plans.cleaning import clean_lab_results
from carestrata.plans.cohorts import high_risk_patients
from carestrata.plans.labs import lab_statistics, lab_statistics_stacked
from carestrata.sources.storage import Storage
from carestrata.sources.tables import TableFolder
from tests.support import day, get_executed_plan, settings

DISABLE_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows belong to one patient."""
    return spark.range(60_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS id", "IF(id % 3 = 0, 0, id) AS patient_id"
    )


def test_skew_join_applies_between_aggregations_on_same_key(spark, facts):
    patients_df = spark.range(30_000).toDF("patient_id")
    per_patient_df = (
        flag_orphans(facts, patients_df)
        .groupBy("patient_id")
        .agg(F.max("id"), F.max("orphan_record"))
    )
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF | SMALL_PARTITION_CONF):
        assert "skew=true" in get_executed_plan(per_patient_df)


def test_duplicates_are_dropped_before_shuffle(facts):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(deduplicate(facts, ["patient_id"], ["id"])),
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, facts):
    lookup_df = spark.range(10).toDF("patient_id")
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        assert "Broadcast" in get_executed_plan(
            join_lookup(facts, lookup_df, ["patient_id"], "inner", max_rows=10)
        )
        assert "Broadcast" not in get_executed_plan(
            join_lookup(facts, lookup_df, ["patient_id"], "inner", max_rows=9)
        )


def test_scans_prune_unused_columns(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = " ".join(
            re.findall(
                r"ReadSchema: .*",
                get_executed_plan(high_risk_patients(spark, small_tables)),
            )
        )
    assert "test_value" in schemas
    assert not re.search(
        "collection_date|ordering_physician|ref_allele|contact|first_name|received_at",
        schemas,
    )


def test_materialize_writes_to_shared_folder(spark):
    [path] = workspace.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert workspace.shared_folder(spark).removeprefix("file:") in path


def test_scratch_space_deletes_only_its_own_files_on_exit(spark):
    def materialize_file():
        return workspace.materialize(
            spark.range(3, numPartitions=1), "numbers"
        ).inputFiles()[0]

    paths = [materialize_file()]
    with pytest.raises(InterruptedError), workspace.scratch_space(spark):
        paths += [
            materialize_file(),
            *workspace.run_concurrently(spark, [materialize_file]),
        ]
        raise InterruptedError
    assert [Storage(spark).exists(path) for path in [*paths, materialize_file()]] == [
        True,
        False,
        False,
        True,
    ]


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "job", [lab_statistics, lab_statistics_stacked, clean_lab_results]
)
def test_reused_lab_feed_is_read_once(spark, small_tables, job, monkeypatch):
    read_feed, feeds_read = TableFolder.feed, []
    monkeypatch.setattr(
        TableFolder,
        "feed",
        lambda self, feed: feeds_read.append(feed.name) or read_feed(self, feed),
    )
    result_df = job(spark, small_tables)
    assert feeds_read == [LAB_RESULTS.name]
    assert not [
        path
        for path in result_df.inputFiles()
        if f"/{LAB_RESULTS.name}.parquet" in path
    ]


def test_received_at_filter_is_pushed_down(spark, small_tables):
    labs_df = TableFolder(spark, small_tables, (day(1), day(9))).feed(LAB_RESULTS)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PushedFilters: .*LessThan\(received_at", get_executed_plan(labs_df)
        )
