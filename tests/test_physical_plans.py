"""Test physical plan properties that results on small datasets would not reveal."""

from __future__ import annotations

import re

import pytest

from motelake.analytics import queries as analytics
from motelake.ingest.frames import parse_frames, select_valid_readings
from motelake.ingest.repeats import deduplicate
from motelake.plans.queries import READINGS_WITH_HOURLY_SQL
from motelake.plans.views import run_sql
from motelake.rollups.hourly import rebuild_hourly
from motelake.sources import dataset
from tests.building import at, readings
from tests.comparing import data_dir, get_executed_plan, rows


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


def get_query_plan(spark, query) -> str:
    return get_executed_plan(query(spark, data_dir("sf0.001")))


def test_daily_temperature_uses_column_pruning_pushdown_and_partial_aggregation(spark):
    plan = get_query_plan(spark, analytics.daily_temperature)
    assert (
        "ReadSchema: struct<time:timestamp,dev_place:string,temperature:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(temperature)]" in plan
    assert "partial_avg" in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.null_profile,
        analytics.distinct_counts,
        analytics.device_health_board,
        analytics.device_outages,
        analytics.frame_loss,
        analytics.search_payload,
        analytics.radio_channel_profile,
    ],
)
def test_query_scans_once_without_joins_or_python_udfs(spark, query):
    plan = get_query_plan(spark, query)
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|Pandas", plan)


def test_top_n_queries_avoid_full_sort(spark):
    assert "TakeOrderedAndProject" in get_query_plan(spark, analytics.recent_readings)
    poor_signal_plan = get_executed_plan(
        analytics.poor_signal(spark, data_dir("sf0.001")).limit(50)
    )
    assert "TakeOrderedAndProject" in poor_signal_plan
    assert (
        "PushedFilters: [Or(LessThan(rssi,-100),LessThan(lora_snr,0.0))]"
        in poor_signal_plan
    )


def test_duplicates_are_dropped_before_shuffle(spark):
    deduplicated_df = deduplicate(dataset.sensor_data(spark, data_dir("sf0.001")))
    for plan in (
        get_query_plan(spark, analytics.latest_readings),
        get_executed_plan(deduplicated_df),
    ):
        assert re.search(r"WindowGroupLimit .*, 1, Partial", plan)


def test_deduplication_shuffles_only_duplicate_transmissions(spark):
    plan = get_executed_plan(
        deduplicate(dataset.sensor_data(spark, data_dir("sf0.001")))
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning"),
        plan.count("SortMergeJoin"),
    ) == (2, 1, 0)
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin [^\n]* Inner", plan, re.DOTALL
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    valid_df = select_valid_readings(
        parse_frames(dataset.uplink_log(spark, data_dir("sf0.001")))
    )
    plan = get_executed_plan(valid_df.where("rssi < -100 AND temperature > 0"))
    # Every line gets two typed parses. Ambiguous lines also get a strict parse, plus two for their raw string values.
    assert (plan.count("from_json("), plan.count("parseJson(")) == (4, 1)


def test_hourly_rollup_join_and_sort_use_single_shuffle(spark, store, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    values = [
        (70, None, None),
        (30, "", 5.0),
        (20, None, 1.0),
        (40, None, 2.0),
        (10, "a", 7.0),
    ]
    data = [
        {"time": at(minutes=minute), "device_name": name, "temperature": value}
        for minute, name, value in values
    ]
    store.append(readings(spark, data))
    rebuild_hourly(store)
    result_df = run_sql(store, READINGS_WITH_HOURLY_SQL)
    assert [row[-2:] for row in rows(result_df)] == [
        (1, 7.0),
        (2, 1.5),
        (1, 5.0),
        (2, 1.5),
        (1, None),
    ]
    assert get_executed_plan(result_df).count("Exchange") == 1
