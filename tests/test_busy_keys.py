"""Test skew-aware operators against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordering, skew
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.medians import lower_median
from tallyhouse.operators.time_joins import asof_join, interval_join
from tests.rows import (
    create_df,
    nightly_run_time,
    get_physical_plan,
    session_settings,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_keys(rng: Random, count: int) -> list[int | None]:
    return [rng.choice([0, 0, None, rng.randrange(1, 60)]) for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = Random(1)
    df = create_df(
        spark, "key long, v int", *[(key, 1) for key in generate_skewed_keys(rng, 200)]
    )
    lookup_df = create_df(
        spark, "key int, label int", (0, 1), (0, 2), (None, 3), (5, 4), (99, 5)
    )
    assert values(join_lookup(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_salting_distributes_duplicate_rows_from_different_partitions(spark):
    df = spark.range(3000, numPartitions=50).selectExpr("if(id % 3 = 0, -1, id) AS key")
    with session_settings(spark, {skew.ROWS_PER_SLICE_SETTING: "100"}):
        salted_df = skew.find_hot_keys(df, ["key"]).salt(df)
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 200
    )


def test_salts_are_stable_on_retry_despite_row_order_and_float_rounding(spark):
    df = spark.range(50, numPartitions=1).selectExpr(
        "0 AS key", "id % 20 AS no", "0.3D AS total"
    )
    retried_df = df.sortWithinPartitions(F.desc("no")).withColumn(
        "total", F.lit(0.1 + 0.2)
    )
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert values(hot_keys.salt(df), "no", "_salt") == values(
        hot_keys.salt(retried_df), "no", "_salt"
    )


def test_hot_keys_beyond_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 2)
    df = spark.range(100).selectExpr("id % 5 AS key")
    assert join_lookup(df, df.distinct(), ["key"], "inner").count() == 100


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("running", "aggregate"),
    [(ordering.running_sum, F.sum), (ordering.running_max, F.max)],
)
def test_running_aggregates_match_window_functions(spark, keys, running, aggregate):
    rng = Random(2)
    indexed_keys = enumerate(generate_skewed_keys(rng, 300))
    records = [
        (key, i, rng.choice([None, rng.randrange(-9, 99)])) for i, key in indexed_keys
    ]
    df = create_df(spark, "key int, at int, v int", *records)
    window = Window.partitionBy(keys).orderBy("at")
    expected_df = df.withColumn("so_far", aggregate("v").over(window))
    assert values(running(df, keys, ["at"], so_far="v")) == values(expected_df)


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(spark):
    keys = generate_skewed_keys(Random(3), 300)
    df = create_df(spark, "key int", *[(key,) for key in keys])
    expected = list(
        enumerate(sorted(keys, key=lambda key: -1 if key is None else key), start=41)
    )
    for input_df in (df, df.repartition(5)):
        assert (
            values(ordering.assign_surrogate_keys(input_df, "id", ["key"], 41))
            == expected
        )


def test_lower_median_is_exact_for_close_and_equal_values(spark):
    rng = Random(4)
    choices = [1e-300, 1.0, 1.0, 1.0000001, 1.0000002, 2.0, 1e300]
    records = [
        (key or 0, rng.choice(choices)) for key in generate_skewed_keys(rng, 400)
    ]
    groups = defaultdict(list)
    for key, value in records:
        groups[key].append(value)
    expected = sorted(
        (key, median_low(group), len(group)) for key, group in groups.items()
    )
    df = create_df(spark, "key int, v double", *records)
    assert values(lower_median(df, ["key"], "v")) == expected


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = Random(5).sample(range(-100, 100), 200)
    star = list(range(1000, 1100))
    ring = [2**60, 2**60 + 1, 2**60 + 2]
    edges = [*zip(chain, chain[1:]), *[(star[50], dst) for dst in star]]
    edges += zip(ring, ring[1:] + ring[:1])
    with session_settings(spark, {skew.ROWS_PER_SLICE_SETTING: "60"}):
        components_df = connected_components(create_df(spark, "a long, b long", *edges))
    assert "Arrow" not in get_physical_plan(components_df)
    nodes_by_component = defaultdict(list)
    for node, component in values(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [sorted(chain), star, ring]


def test_asof_join_picks_latest_match_and_breaks_ties_by_greatest_row(spark):
    rng = Random(6)

    def generate_rows():
        keys = enumerate(generate_skewed_keys(rng, 120))
        return [(row_id, key, rng.choice([None, *range(20)])) for row_id, key in keys]

    def find_expected_match(key, time):
        candidates = [
            (t, row_id)
            for row_id, k, t in right_rows
            if None not in (k, t, time) and k == key
        ]
        return max((row for row in candidates if row[0] <= time), default=(None, None))[
            1
        ]

    left_rows = generate_rows()
    right_rows = generate_rows()
    left_df, right_df = (
        create_df(spark, "no int, key int, t int", *rows)
        for rows in (left_rows, right_rows)
    )
    joined_df = asof_join(left_df, right_df, ["key"], "t", "t", "match")
    actual = values(joined_df.selectExpr("no", "match.no AS matched"))
    assert actual == [
        (row_id, find_expected_match(key, time)) for row_id, key, time in left_rows
    ]


def test_interval_join_emits_each_pair_once_for_any_interval_length(spark):
    rng = Random(7)
    timestamps = [
        nightly_run_time(1) + timedelta(seconds=512 * step) for step in range(-20, 20)
    ]
    durations = [
        timedelta(seconds=seconds)
        for seconds in (-1, 0, 512, 1024, 1025, 10**5, 10**10)
    ]
    starts = enumerate(rng.choices(timestamps, k=60))
    intervals = [
        (i, i % 2, start, start + rng.choice(durations)) for i, start in starts
    ]
    events = [(i, i % 2, ts) for i, ts in enumerate(rng.choices(timestamps, k=60))]
    open_interval = (99, 0, nightly_run_time(1), None)
    null_time_event = (99, 0, None)
    left_df = create_df(
        spark,
        "span int, key int, start timestamp, end timestamp",
        *intervals,
        open_interval,
    )
    right_df = create_df(
        spark, "event int, key int, time timestamp", *events, null_time_event
    )
    joined_df = interval_join(left_df, right_df, ["key"], "start", "end", "time")
    expected = [
        (a, b)
        for a, k, s, e in intervals
        for b, key, t in events
        if k == key and s <= t <= e
    ]
    assert values(joined_df, "span", "event") == expected


def test_long_interval_joins_hot_key_events_once_across_many_partitions(spark):
    bounds = (nightly_run_time(1), nightly_run_time(1).replace(year=2025))
    interval_df = create_df(
        spark, "key int, start timestamp, end timestamp", (1, *bounds)
    )
    events_df = spark.range(800).selectExpr(
        "1 AS key", "timestamp_seconds(1704164400 + id) AS time"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = interval_join(
            interval_df, events_df, ["key"], "start", "end", "time"
        )
        partition_counts = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(count for (count,) in partition_counts) == 800 and max(
        partition_counts
    ) < (200,)


def test_sequential_ids_are_contiguous_across_empty_and_uneven_partitions(spark):
    df = spark.range(0, 80, numPartitions=8).filter("id < 3 OR id BETWEEN 35 AND 61")
    numbered_df = ordering.assign_sequential_ids(df, "key", start=100)
    assert numbered_df.columns == ["key", "id"]
    assert values(numbered_df) == list(enumerate([0, 1, 2, *range(35, 62)], start=100))
