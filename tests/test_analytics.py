"""Hand-computed tests for ordering, limits and boundary conditions, which unordered row comparisons miss."""

from __future__ import annotations

import bisect
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from motelake.analytics import (
    climate,
    devices,
    gateways,
    inventory,
    payloads,
    quality,
    signal,
)
from tests.building import EPOCH, at, readings, make_rows
from tests.comparing import assert_same_rows, rows


def test_date_range_of_single_day_spans_zero_days(spark):
    df = readings(spark, make_rows("time", [at(), at(hours=23)]))
    assert rows(inventory.date_range(df)) == [(date(2024, 1, 1), date(2024, 1, 1), 0)]


def test_summaries_handle_empty_input(spark):
    empty_df = readings(spark, [])
    assert rows(inventory.table_overview(empty_df)) == [(0, None, None, None, 0, 0)]
    assert rows(gateways.gateway_overview(empty_df)) == [(0, 0, 0, None, None)]
    assert rows(quality.null_profile(empty_df, ["vdd"])) == [("vdd", 0, 0, None)]
    assert rows(quality.data_gaps(empty_df)) == []


def test_latest_readings_preserve_nulls_and_sort_null_devices_last(spark):
    records = [
        {"device_name": None, "temperature": 1.0},
        {"temperature": 9.0},
        {"time": at(hours=1)},
    ]
    latest_df = inventory.latest_readings(readings(spark, records))
    assert rows(latest_df.select("device_name", "temperature")) == [
        ("a", None),
        (None, 1.0),
    ]


def test_daily_temperature_sorts_newest_first_and_supports_limit(spark):
    records = [
        {"time": at(days=day), "dev_place": place}
        for day in (0, 1)
        for place in (None, "b", "B")
    ]
    top_df = (
        climate.daily_temperature(readings(spark, records, temperature=1.0))
        .limit(4)
        .select("day", "dev_place")
    )
    assert rows(top_df) == [
        (at(days=1), "B"),
        (at(days=1), "b"),
        (at(days=1), None),
        (at(), "B"),
    ]


def test_stddev_of_single_reading_is_null(spark):
    df = readings(
        spark, [{"temperature": 1.005}, {}, {"dev_place": "attic", "temperature": 30.0}]
    )
    assert rows(climate.temperature_by_place(df)) == [
        ("attic", 1, 30.0, 30.0, 30.0, None),
        ("roof", 1, 1.01, 1.01, 1.01, None),
    ]


def test_last_day_window_has_exclusive_start_and_no_upper_bound(spark):
    df = readings(
        spark,
        make_rows("time", [at(), at(microseconds=1), at(hours=25)]),
        temperature=1.0,
    )
    assert rows(climate.hourly_temperature(df, at(days=1)).select("hour")) == [
        (at(hours=25),),
        (at(),),
    ]
    assert rows(
        climate.quarter_hour_summary(df, at(days=1)).select("reading_count")
    ) == [(1,), (1,)]


def test_extremes_keep_all_ties(spark):
    df = readings(spark, make_rows("temperature", [1.0, 1.0, 5.0, 9.0, None]))
    assert rows(climate.temperature_extremes(df).select("temperature")) == [
        (9.0,),
        (1.0,),
        (1.0,),
    ]


def test_moving_average_weights_days_equally_and_skips_empty_days(spark):
    df = readings(
        spark,
        [{"temperature": 10.0}] * 3 + [{"time": at(days=19), "temperature": 20.0}],
    )
    assert rows(climate.moving_average(df)) == [
        (at(days=19), "a", 20.0, 15.0),
        (at(), "a", 10.0, 10.0),
    ]


def test_anomalies_strictly_exceed_two_standard_deviations(spark):
    boundary_records = make_rows(
        "temperature", [21.2] * 7 + [21.1, 21.3], device_name="b"
    )
    df = readings(
        spark, make_rows("temperature", [0.0] * 9 + [10.0]) + boundary_records
    )
    assert_same_rows(
        climate.temperature_anomalies(df), [(at(), "a", "roof", 10.0, 1.0, 9 / 10**0.5)]
    )


def test_constant_temperature_yields_no_anomalies_and_null_correlation(spark):
    constant_df = spark.range(0, 100_000, 1, 7).selectExpr(
        "timestamp_seconds(id) AS time",
        "string(id % 300) AS device_name",
        "string(id % 300) AS dev_place",
        "id % 300 / 10 AS temperature",
        "double(id % 97) AS humidity",
    )
    assert rows(climate.temperature_anomalies(constant_df)) == []
    assert {
        correlation
        for _, correlation, _ in rows(climate.temperature_humidity_corr(constant_df))
    } == {None}


def test_battery_status_uses_peak_or_latest_voltage(spark):
    df = readings(
        spark,
        [
            {"vdd": 3600},
            *make_rows("vdd", [3100, 3300], time=at(days=1)),
            {"time": at(days=2)},
        ],
    )
    assert rows(devices.battery_status(df)) == [("a", "roof", at(days=1), 3600, "Good")]
    assert rows(devices.battery_status(df, basis="latest")) == [
        ("a", "roof", at(days=1), 3100, "Low")
    ]
    with pytest.raises(ValueError):
        devices.battery_status(df, basis="mean")


def test_mean_voltage_rounds_half_up(spark):
    assert rows(
        devices.daily_battery(readings(spark, make_rows("vdd", [3500, 3501])))
    ) == [(at(), "a", 3501)]


def test_motion_and_signal_thresholds_are_strict(spark):
    motion_df = readings(spark, make_rows("acc_motion", [None, 0, 50, 51]))
    assert rows(devices.motion_summary(motion_df)) == [("a", "roof", 2, 4, 50.0)]
    assert rows(devices.recent_motion(motion_df).select("acc_motion")) == [(51,)]
    signal_levels = [(-100, 0.0), (-101, None), (None, -1.0), (None, 3.0)]
    signal_df = readings(
        spark, [{"rssi": rssi, "lora_snr": snr} for rssi, snr in signal_levels]
    )
    assert (
        rows(signal.poor_signal(signal_df).select("rssi", "lora_snr"))
        == signal_levels[1:3]
    )


def test_signal_percentiles_are_within_one_percent_rank_error(spark):
    rng = random.Random(1)
    snr_by_gateway = {
        "busy": [rng.gauss(0, 5) for _ in range(20_000)],
        None: [3.0, 1.0],
        "": [2.0],
    }
    records = [
        row
        for gateway, values in snr_by_gateway.items()
        for row in make_rows("lora_snr", [*values, None], gateway_id=gateway)
    ]
    estimates = rows(signal.signal_percentiles(readings(spark, records).repartition(9)))
    assert {(gateway, metric) for gateway, metric, *_ in estimates} == {
        (gateway, "lora_snr") for gateway in snr_by_gateway
    }
    for gateway, _, count, *percentiles in estimates:
        sorted_values = sorted(snr_by_gateway[gateway])
        assert count == len(sorted_values)
        for quantile, value in zip((0.05, 0.5, 0.95), percentiles):
            assert value in sorted_values
            assert (
                bisect.bisect_left(sorted_values, value)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                bisect.bisect_right(sorted_values, value)
                >= (quantile - 0.01) * count - 1
            )


def test_gaps_include_empty_days(spark):
    df = readings(spark, [{}] * 100 + [{"time": at(days=2)}] * 99)
    assert rows(quality.data_gaps(df)) == [
        (date(2024, 1, 3), 99),
        (date(2024, 1, 2), 0),
    ]


def test_outages_exceed_three_hours_and_may_be_ongoing(spark):
    df = readings(
        spark, make_rows("time", [EPOCH, at(), at(hours=3), at(hours=7), at(hours=13)])
    )
    expected = [("a", at(hours=3), at(hours=7), 4.0), ("a", at(hours=7), None, 5.0)]
    assert_same_rows(quality.device_outages(df, at(hours=12)), expected)


def test_only_short_gaps_are_filled(spark):
    records = [
        {"time": at(hours=hour), "temperature": value}
        for hour, value in [(23, 0.0), (26, 6.0), (33, 1.0)]
    ]
    filled_df = (
        quality.hourly_gap_fill(readings(spark, records))
        .filter("filled")
        .select("hour", "avg_temperature")
    )
    assert_same_rows(filled_df, [(at(hours=24), 2.0), (at(hours=25), 4.0)])


def test_frame_loss_tracks_counter_across_hour_and_day_boundaries(spark):
    frames = [(0, 5), (0, 5), (0.5, 6), (1, 9), (1.5, 0), (24, 0), (48, 3)]
    df = readings(
        spark,
        [
            {"time": at(hours=hour), "frame_counter": counter}
            for hour, counter in frames
        ],
        dev_eui="u",
    )
    expected = [(1, 4, 2, 1, 1 / 3), (2, 0, 0, 0, None), (3, 1, 2, 0, 2 / 3)]
    assert_same_rows(
        quality.frame_loss(df).withColumn("day", F.day("day")).drop("dev_eui"), expected
    )


def test_gateway_summaries_are_not_weighted_by_reading_count(spark):
    gateway_latitudes = (
        [("a", 3.0), ("a", 0.0), ("a", -1e-8), (None, 0.0)]
        + [("b", 0.0)] * 9
        + [("c", None)]
    )
    records = [
        {"gateway_id": gateway, "gateway_latitude": latitude}
        for gateway, latitude in gateway_latitudes
    ]
    df = readings(spark, records, gateway_longitude=1.0)
    assert_same_rows(gateways.gateway_overview(df), [(5, 3, 3, (3 - 1e-8) / 5, 1.0)])
    locations_df = gateways.gateway_locations(df).drop("positions")
    assert rows(locations_df) == [("a", 3, True), ("b", 1, False), (None, 1, False)]
    assert_same_rows(
        gateways.gateway_sites(df),
        [
            ("0.000000,1.000000", 0.0, 1.0, ["a", "a", "b", None], 4),
            ("3.000000,1.000000", 3.0, 1.0, ["a"], 1),
        ],
    )


def test_device_and_gateway_with_same_name_are_distinct_nodes(spark):
    edges = [
        ("d1", "g3"),
        ("d1", "g2"),
        ("d2", "g2"),
        ("d2", "g1"),
        ("g1", "d1"),
        (None, "g9"),
        ("d9", None),
    ]
    df = readings(
        spark,
        [{"device_name": device, "gateway_id": gateway} for device, gateway in edges],
    )
    largest_component = [
        ("device", "d1"),
        ("device", "d2"),
        ("gateway", "g1"),
        ("gateway", "g2"),
        ("gateway", "g3"),
    ]
    expected = [(*node, "g1", 2, 3) for node in largest_component] + [
        ("device", "g1", "d1", 1, 1),
        ("gateway", "d1", "d1", 1, 1),
    ]
    assert_same_rows(gateways.coverage_islands(df), expected)


@pytest.mark.parametrize(
    ("key", "value", "expected"),
    [
        ("k", ..., [0, 1, 2, 3, 4, 5, 6]),
        ("k", 1, [0, 1, 5]),
        ("k", "1", [2]),
        ("k", True, [3]),
        ("k", None, [4]),
        ("k", 2.5, [6]),
        ('it\'s "a.b"', -3, [7]),
    ],
)
def test_filter_payload_matches_only_values_of_same_json_type(
    spark, key, value, expected
):
    raw_payloads = [
        '{"k": 1}',
        '{ "k"\n:0.1e1}',
        '{"k": "1"}',
        '{"k": true}',
        '{"k": null}',
        '{"k": 2, "\\u006b": 1}',
    ]
    raw_payloads += [
        '{"k": 1, "k": 2.50}',
        '{"it\'s \\"a.b\\"": -3}',
        '{"K": 1, "in": {"k": 1}}',
        '{"k": 1} x',
        '["k"]',
        None,
    ]
    df = readings(
        spark,
        [
            {"x": row_id, "raw_object": payload}
            for row_id, payload in enumerate(raw_payloads)
        ],
    )
    assert (
        sorted(
            row_id
            for (row_id,) in rows(payloads.filter_payload(df, key, value).select("x"))
        )
        == expected
    )
