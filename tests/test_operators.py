"""Test the generic operators against brute-force results on random data with one hot key."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, isnull, lit

from carestrata.operators import joins, periods
from carestrata.operators.components import component_roots
from carestrata.operators.dedup import deduplicate_selection, deduplicate
from carestrata.operators.frequent import frequent_values
from carestrata.operators.sequences import Ordering, linear_trend, with_sequence
from tests.support import assert_same_rows, day, settings, table


@pytest.fixture
def chance():
    return random.Random(7)


def generate_skewed_key(chance):
    return "hot" if chance.random() < 0.4 else f"k{chance.randrange(40)}"


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.fixture
def readings(chance):
    serials = chance.sample(range(-300, 700), 400)
    return [
        (
            generate_skewed_key(chance),
            day(chance.randrange(6)),
            serial,
            chance.randrange(1, 90) / 10,
        )
        for serial in serials
    ]


def create_reading_df(spark, rows):
    return table(
        spark, "key string, day date, serial long, value double", rows
    ).repartition(3)


def test_deduplicate_treats_null_keys_as_equal(spark):
    df = table(
        spark,
        "key string, seq long",
        [("a", 3), (None, 5), ("a", 2), (None, 4), ("A", 9)],
    )
    assert_same_rows(
        deduplicate(df.repartition(3), ["key"], ["seq"]),
        [("a", 2), (None, 4), ("A", 9)],
    )


def test_deduplicate_selection_drops_rows_with_earlier_unselected_duplicate(spark):
    rows = [
        ("a", 1, False),
        ("a", 2, True),
        ("b", 3, True),
        ("b", 4, True),
        (None, 5, False),
        (None, 6, True),
    ]
    full_df = table(
        spark, "key string, seq long, wanted boolean", [*rows, ("c", 7, True)]
    )
    deduplicated_df = deduplicate_selection(
        full_df.filter("wanted"), full_df, "key", "seq"
    )
    assert_same_rows(deduplicated_df, [("b", 3, True), ("c", 7, True)])


@pytest.fixture(params=[1, 12])
def partitions(spark, request):
    conf = {
        "spark.sql.shuffle.partitions": request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        yield request.param


@pytest.fixture(params=[0, 50, 10_000], ids=["all heavy", "one heavy", "all light"])
def ordering(request):
    return Ordering(["key"], ["day"], "serial", heavy_rows=request.param)


def test_only_hot_key_is_detected_as_skewed(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 100) AS key", "id << 24 AS serial"
    )
    branches = [
        lambda subset_df, tag=tag: subset_df.select(
            isnull("key"), lit(tag).alias("way")
        )
        for tag in ("light", "heavy")
    ]
    tagged_df = Ordering(["key"], serial="serial").by_weight(df, *branches).distinct()
    assert_same_rows(tagged_df, [(True, "heavy"), (False, "light")])


def test_hot_key_with_sparse_serials_is_balanced_across_partitions(spark, partitions):
    df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "0 AS day", "id << 24 AS serial"
    )
    counts_df = (
        Ordering(["key"], ["day"], "serial")
        .cut(df)
        .groupBy("_run")
        .agg(count_if(col("key") == 0))
    )
    assert (
        max(hot_key_count for _, hot_key_count in counts_df.collect())
        <= 1.5 * 6000 / partitions
    )


def test_sequence_is_independent_of_partitioning(spark, readings, partitions, ordering):
    expected = []
    for group in group_by_key(readings).values():
        serials = [serial for _, serial, _ in sorted(group)]
        padded = [None, *serials, None]
        expected += [
            (serial, i, padded[i], padded[i + 2], serials[0])
            for i, serial in enumerate(serials)
        ]
    result_df = with_sequence(create_reading_df(spark, readings), ordering, ["serial"])
    assert_same_rows(
        result_df.select(
            "serial", "position", "previous.serial", "next.serial", "first.serial"
        ),
        expected,
    )


def test_trend_matches_numpy_polyfit(spark, readings, partitions, ordering):
    expected = []
    for key, group in group_by_key(readings).items():
        values = [value for *_, value in sorted(group)]
        slope = (
            float(np.polyfit(range(len(values)), values, 1)[0])
            if len(values) > 1
            else None
        )
        expected.append((key, len(values), values[0], values[-1], slope))
    assert_same_rows(
        linear_trend(create_reading_df(spark, readings), ordering, "value"), expected
    )


def test_trend_is_exact_for_flat_series_and_handles_extreme_values(spark, ordering):
    series = {
        "flat": [5.3, 7.9, 5.3],
        "balanced": [0.4, 0.1, 0.2, 0.7, 0.1],
        "huge": [1e30, 3e30],
    }
    series |= {
        "barely": [1.0, 1.0000000000000002],
        "large": [100000000.1] * 7,
        "infinite": [1.0, float("inf")],
    }
    series |= {
        "tiny among huge": [1e300, 1e-300, 2e-300, 1e300],
        "mixed": [40000000.3, 0.05, 120000000.05, 0.3],
    }
    rows = [
        (key, day(i), i, value)
        for key, values in series.items()
        for i, value in enumerate(values)
    ]
    trends_df = linear_trend(create_reading_df(spark, rows), ordering, "value")
    slopes = {row.key: row.slope for row in trends_df.collect()}
    assert slopes["flat"] == slopes["balanced"] == 0 < slopes["barely"]
    assert slopes["huge"] == pytest.approx(2e30)
    assert slopes["large"] == slopes["mixed"] == 0 < slopes["tiny among huge"]
    assert slopes["infinite"] is None


def test_as_of_join_selects_last_reading_of_latest_day(spark, chance, readings):
    events = [
        (event_id, generate_skewed_key(chance), day(chance.randrange(-2, 9)))
        for event_id in range(200)
    ]
    events += [(-1, None, day(3)), (-2, "hot", None), (-3, "stranger", day(3))]
    by_key = group_by_key(readings)
    expected = []
    for event_id, key, as_of_date in events:
        latest = max(
            [
                reading
                for reading in by_key[key]
                if as_of_date and reading[0] <= as_of_date
            ],
            default=(None,) * 3,
        )
        expected.append((event_id, latest[0], latest[2]))
    events_df = table(spark, "number int, key string, asked date", events)
    joined_df = joins.join_as_of(
        events_df, create_reading_df(spark, readings), ["key"], "asked", "day", "serial"
    )
    assert_same_rows(joined_df.select("number", "day", "value"), expected)


@pytest.fixture
def spans(chance):
    starts = [chance.randrange(100) for _ in range(250)]
    lengths = [0, 0, 1, 5, 40, 30_000]
    return [
        (
            generate_skewed_key(chance),
            i,
            day(start),
            day(start + chance.choice(lengths)),
        )
        for i, start in enumerate(starts)
    ]


def create_interval_df(spark, rows):
    return table(spark, "key string, span int, start date, end date", rows).repartition(
        3
    )


def test_range_join_finds_each_covering_period_once(spark, chance, spans):
    events = [
        (event_id, generate_skewed_key(chance), day(chance.randrange(-40, 200)))
        for event_id in range(200)
    ]
    by_key = group_by_key(spans)
    expected = [
        (event_id, span_id)
        for event_id, key, event_date in events
        for span_id, start, end in by_key[key]
        if start <= event_date <= end
    ]
    events_df = table(spark, "number int, key string, on date", events)
    joined_df = joins.join_periods(
        events_df, create_interval_df(spark, spans), ["key"], "on", "start", "end"
    )
    assert_same_rows(joined_df.select("number", "span"), expected)


def test_overlap_counts_match_pairwise_comparison(spark, spans):
    spans = [
        (key, span_id, start, None if span_id % 9 == 0 else end)
        for key, span_id, start, end in spans
    ]
    bounded_by_key = group_by_key(
        (key, span_id, start, end or day(99_999)) for key, span_id, start, end in spans
    )
    expected = [
        (
            span_id,
            sum(
                other_id != span_id and other_start < end and start < other_end
                for other_id, other_start, other_end in group
            ),
        )
        for group in bounded_by_key.values()
        for span_id, start, end in group
    ]
    overlaps_df = periods.count_overlaps(
        create_interval_df(spark, spans), ["key"], "start", "end"
    )
    assert_same_rows(overlaps_df.select("span", "overlap_count"), expected)


def test_concurrency_steps_match_daily_counts(spark, spans):
    spans = [span for span in spans if span[3] < day(1000)]
    expected = Counter(
        (key, n)
        for key, _, start, end in spans
        for n in range(start.toordinal(), end.toordinal() + 1)
    )
    steps = periods.concurrency_steps(
        create_interval_df(spark, spans), ["key"], "start", "end"
    ).collect()
    assert {
        (step.key, step.day.toordinal() + n): step.running
        for step in steps
        for n in range(step.days)
    } == expected


def test_filter_by_keys_is_null_safe_and_does_not_duplicate_rows(spark):
    df = table(spark, "key string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 4)])
    keys_df = table(spark, "key string", [("a",), ("a",), (None,)])
    assert_same_rows(
        joins.filter_by_keys(df, keys_df, ["key"]), [("a", 1), ("a", 2), (None, 3)]
    )
    assert_same_rows(joins.filter_by_keys(df, keys_df, ["key"], "anti"), [("b", 4)])


def test_connected_components_handle_chain_star_and_ring_graphs(spark, chance):
    nodes = chance.sample(range(1000), 400)
    chain = nodes[:120]
    star = nodes[120:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
    ] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        component_roots(table(spark, "a int, b int", edges).repartition(4), "a", "b"),
        expected,
    )


def test_frequent_values_are_counted_exactly(spark, chance):
    values = (
        [f"rare{n}" for n in range(4000)]
        + ["hot"] * 801
        + ["on the line"] * 100
        + ["just under"] * 99
    )
    chance.shuffle(values)
    df = table(
        spark, "a string, b string", [(value, None) for value in values + [None] * 9000]
    ).repartition(4)
    expected = [("a", "hot", 5000, 801), ("a", "on the line", 5000, 100)]
    assert_same_rows(frequent_values(df, ["a", "b"], 0.02), expected)
