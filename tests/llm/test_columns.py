"""Tests for the size of the Arrow batches passed to Python workers."""

import pyarrow as pa

from carestrata.llm.columns import BATCH_BYTES_SETTING, small_batches
from tests.support import settings


def test_small_batches_resets_on_exit_and_respects_session_config(spark):
    def get_max_batch_size():
        texts = spark.range(20, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 1000000) AS text"
        )
        sizes = texts.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return max(size for (size,) in sizes.collect())

    spark.conf.unset(BATCH_BYTES_SETTING)
    with small_batches(spark):
        assert get_max_batch_size() == 5
    assert get_max_batch_size() == 20
    with settings(spark, {BATCH_BYTES_SETTING: "8m"}), small_batches(spark):
        assert get_max_batch_size() == 9
