"""Test that the Bloom filter loses no rows. The duplicate audit uses it to avoid shuffling entire feeds."""

import pytest
from carestrata.clinical.cleaning import LAB_CLEANER
from carestrata.operators.sieve import BLOCK_BITS, BloomFilter


@pytest.mark.parametrize(("block_bits", "most_hits"), [(BLOCK_BITS, 510), (0, 4000)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, block_bits, most_hits
):
    df = spark.range(5000).selectExpr("id", "nullif(id, 7) AS _block")
    bloom = BloomFilter.of_keys(df.filter("id < 500"), ["_block"], block_bits)
    hits, misses = (
        [row.id for row in filter_fn(df, ["_block"]).collect()]
        for filter_fn in (bloom.hits, bloom.misses)
    )
    assert sorted(hits + misses) == list(range(5000))
    assert set(range(500)) <= set(hits) and len(hits) <= most_hits
