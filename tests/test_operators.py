"""Test the generic operators against brute-force results on inputs with ties, high-degree nodes and skewed keys."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from motelake.functions.clock import DAY, HOUR, SECOND
from motelake.operators.components import with_connected_components
from motelake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    as_of_join,
    null_safe_join,
    sized_lookup,
)
from motelake.operators.layout import skew_safe_sort
from motelake.operators.proximity import cluster_by_proximity
from motelake.operators.ranking import exact_median, latest_per_key, with_global_rank
from motelake.operators.sequences import (
    count_sessions,
    merge_spans,
    filter_running_maxima,
    compute_runs_per_slice,
    merge_runs,
)
from tests.building import at, make_df
from tests.comparing import assert_same_rows, get_executed_plan, rows

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def groups_by_label(labelled_rows: list[tuple]) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in labelled_rows:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def haversine_metres(p: tuple, q: tuple) -> float:
    (lat_p, lon_p), (lat_q, lon_q) = map(math.radians, p), map(math.radians, q)
    lon_term = math.cos(lat_p) * math.cos(lat_q) * math.sin((lon_q - lon_p) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_q - lat_p) / 2) ** 2 + lon_term)))
    )


def test_small_lookup_is_broadcast(spark):
    lookup_df = sized_lookup(spark.range(10).groupBy("id").count())
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(1000).join(lookup_df, "id")
    )


def test_large_lookup_uses_skew_join_instead_of_broadcast(spark, configure):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "100",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 > 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    plan = get_executed_plan(
        fact_df.join(sized_lookup(fact_df.groupBy("key").count()), "key")
    )
    assert "SortMergeJoin(skew=true)" in plan
    assert "Broadcast" not in plan


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "k string, a int", [(None, 1), ("", 2), ("x", 3)])
    right = make_df(spark, "k string, b int", [(None, 10), ("x", 30)])
    assert_same_rows(
        null_safe_join(left, right, ["k"], "left"),
        [(None, 1, 10), ("", 2, None), ("x", 3, 30)],
    )


def test_as_of_join_matches_latest_observation_within_tolerance(spark):
    rng = random.Random(2)
    observed_times = sorted({at(minutes=30 * rng.randrange(200)) for _ in range(25)})
    times = [
        at(minutes=15 * step, microseconds=offset)
        for step in range(-4, 420)
        for offset in (0, 1)
    ]
    candidates = (
        (time, [ts for ts in observed_times if time - 3 * HOUR <= ts <= time])
        for time in times
    )
    joined_df = as_of_join(
        make_df(spark, "time timestamp", [(time,) for time in times]),
        make_df(spark, "seen timestamp", [(ts,) for ts in observed_times]),
        "time",
        "seen",
        3 * HOUR,
    )
    assert_same_rows(
        joined_df, [(time, max(matches)) for time, matches in candidates if matches]
    )


def test_latest_per_key_breaks_ties_ascending_with_nulls_last(spark):
    data = [("a", at(hours=1), value) for value in (None, "b", "B")] + [
        ("a", at(), "A"),
        (None, at(), None),
    ]
    latest_df = latest_per_key(
        make_df(spark, "k string, time timestamp, v string", data), ["k"]
    )
    assert_same_rows(latest_df, [("a", at(hours=1), "B"), (None, at(), None)])


def test_skew_safe_sort_spreads_duplicates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_df = skew_safe_sort(
        spark.range(0, 800, 1, 8).selectExpr("id div 1000 AS same"), [F.col("same")]
    )
    assert len(set(rows(sorted_df.select(F.spark_partition_id())))) > 4


def test_global_rank_spans_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_global_rank(spark.range(0, 500, 1, 3), [F.desc("id")], "rank")
    assert_same_rows(ranked_df, [(i, 500 - i) for i in range(500)])
    assert rows(with_global_rank(spark.range(0), [F.col("id")], "rank")) == []


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        size: [float(rng.randrange(5)) for _ in range(size)] for size in range(1, 30)
    }
    data = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    medians_df = exact_median(
        make_df(spark, "k int, v double", data), ["k"], "v", "median"
    )
    assert_same_rows(
        medians_df,
        [(size, statistics.median(values)) for size, values in groups.items()],
    )


def test_merge_spans_handles_bucket_boundaries_and_nested_spans(spark):
    rng = random.Random(4)
    spans = [
        (key, start, start + rng.choice([0, 0, 0, 40]))
        for key in "ab"
        for start in rng.choices(range(900), k=80)
    ]
    expected = []
    for key, start, end in sorted(spans):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 5:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    data = [(key, at(seconds=start), at(seconds=end), 1) for key, start, end in spans]
    merged_df = merge_spans(
        make_df(spark, "k string, start timestamp, end timestamp, n bigint", data),
        ["k"],
        5 * SECOND,
        {"n": F.sum},
    )
    assert_same_rows(
        merged_df,
        [
            (key, at(seconds=start), at(seconds=end), n)
            for key, start, end, n in expected
        ],
    )


def test_sessions_span_multiple_day_boundaries(spark):
    hours = [-4, 0, 0, 10, *range(20, 100, 4), 100.5, 119.5, 124]
    events_df = make_df(
        spark, "k string, time timestamp", [("a", at(hours=hour)) for hour in hours]
    )
    expected = [
        (-4, 0, 3),
        (10, 10, 1),
        (20, 96, 20),
        (100.5, 100.5, 1),
        (119.5, 119.5, 1),
        (124, 124, 1),
    ]
    sessions_df = count_sessions(events_df, ["k"], 4 * HOUR)
    assert_same_rows(
        sessions_df,
        [("a", at(hours=start), at(hours=end), n) for start, end, n in expected],
    )


@pytest.mark.parametrize("change_rate", [0.02, 0.7])
def test_runs_are_merged_across_hour_boundaries(spark, change_rate):
    rng, points, value = random.Random(5), [], "x"
    for minute in sorted(rng.sample(range(4000), 300)):
        value = rng.choice(["x", "y", ""]) if rng.random() < change_rate else value
        points.append(("a", at(minutes=minute), value, minute))
    runs = [list(run) for _, run in groupby(points, key=lambda point: point[2])]
    expected = [
        (
            run[0][2],
            run[0][1],
            run[-1][1],
            next_run and next_run[0][1],
            prev_run and prev_run[0][2],
            run[0][3],
        )
        for prev_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None])
    ]
    hourly_df = compute_runs_per_slice(
        make_df(spark, "k string, time timestamp, v string, id int", points),
        ["k"],
        "v",
        HOUR,
    )
    for partial_runs_df in (hourly_df, merge_runs(hourly_df, ["k"], "v", within=DAY)):
        runs_df = merge_runs(partial_runs_df, ["k"], "v")
        assert_same_rows(
            runs_df.select(
                "v", "valid_from", "last_seen", "valid_to", "previous_value", "id"
            ),
            expected,
        )


def test_running_maxima_exceed_all_preceding_rows(spark):
    rng = random.Random(6)
    data = [
        (key, at(seconds=i // 7 / 2), i, i // 3 + rng.randrange(9))
        for i in range(200)
        for key in "ab"
    ]
    expected = [
        row
        for row in data
        if all(
            row[3] > other[3]
            for other in data
            if other[0] == row[0] and other[2] < row[2]
        )
    ]
    df = make_df(spark, "k string, seen timestamp, id int, v int", data)
    assert_same_rows(
        filter_running_maxima(df, ["k"], ["seen", "id"], "v", timedelta(seconds=2)),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [100, 100_000])
def test_connected_components_of_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(250)] + [
        (300, leaf) for leaf in range(300, 450)
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]
    labelled_df = with_connected_components(
        spark.range(700),
        "id",
        make_df(spark, "a bigint, b bigint", edges),
        edges_per_task,
    )
    assert groups_by_label(rows(labelled_df)) == reference_connected_components(
        range(700), edges
    )


@pytest.mark.parametrize("witnesses", [2, 32])
def test_proximity_clusters_match_all_pairs_comparison(spark, witnesses):
    rng = random.Random(8)

    def sample_positions(
        lat: float, lon: float, metres: float, count: int
    ) -> list[tuple]:
        span = metres / METRES_PER_DEGREE
        return [
            (lat + rng.uniform(0, span), lon + rng.uniform(0, span))
            for _ in range(count)
        ]

    positions = sample_positions(52.0, 1.0, 1500, 90)
    for step in range(5):
        positions += sample_positions(
            0.0, step * (118 + step) / METRES_PER_DEGREE, 25, 25
        )
    positions += [
        (10.0, 179.9996),
        (10.0, -179.9996),
        (90.0, 0.0),
        (90.0, 77.0),
        (89.9995, -120.0),
    ]
    positions += [
        (20.0, 0.0),
        (20 + 99.999 / METRES_PER_DEGREE, 0.0),
        (20 - 100.001 / METRES_PER_DEGREE, 0.0),
    ]
    df = make_df(spark, "north double, east double", positions)
    labelled_df = cluster_by_proximity(df, "north", "east", 100, witnesses)
    edges = [
        (p, q) for p, q in combinations(positions, 2) if haversine_metres(p, q) <= 100
    ]
    actual = groups_by_label(
        [((lat, lon), label) for lat, lon, label in rows(labelled_df)]
    )
    assert actual == reference_connected_components(positions, edges)
