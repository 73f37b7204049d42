"""Tests for whitespace trimming, which avoids regular expressions because it runs on every string value in a feed."""

from pyspark.sql.functions import col, regexp_replace

from carestrata.functions.text import trim_whitespace
from tests.support import evaluate_expression, get_executed_plan


def test_trims_exactly_unicode_whitespace_without_regex(spark):
    texts = [
        f"{char}a{char}b{char}" for char in map(chr, [*range(0x3100), 0xFEFF, 0x1F600])
    ]
    assert evaluate_expression(
        spark, trim_whitespace("x"), texts
    ) == evaluate_expression(spark, regexp_replace("x", r"(?U)\A\s+|\s+\z", ""), texts)
    assert "regexp" not in get_executed_plan(
        spark.range(1).select(trim_whitespace(col("id").cast("string")))
    )
