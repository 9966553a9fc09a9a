"""Boundary and edge case tests for the column functions."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from motelake.functions import clock, geo, json_values, numbers, thresholds
from tests.building import EPOCH, at, make_df
from tests.comparing import rows


def apply_to_values(spark, sql_type: str, values: list, column_fn) -> list:
    result_df = make_df(spark, f"v {sql_type}", [(value,) for value in values]).select(
        column_fn(F.col("v"))
    )
    return [value for (value,) in rows(result_df)]


def assert_maps(spark, sql_type: str, expected: dict, column_fn) -> None:
    assert (
        dict(zip(expected, apply_to_values(spark, sql_type, list(expected), column_fn)))
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = {
        at(days=7, microseconds=-1): at(),
        at(days=7): at(days=7),
        EPOCH: datetime(1969, 12, 29),
    }
    assert_maps(
        spark, "timestamp", expected, lambda time: clock.time_bucket(clock.WEEK, time)
    )


def test_time_bucket_rejects_zero_width():
    with pytest.raises(ValueError):
        clock.time_bucket(timedelta(0))


def test_dates_and_hours_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    times = [at(hours=23, minutes=45), EPOCH - timedelta(microseconds=1)]
    assert apply_to_values(spark, "timestamp", times, clock.utc_date) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]
    assert apply_to_values(spark, "timestamp", times, clock.hour_of_day) == [23, 23]
    assert apply_to_values(
        spark, "string", ["2024-01-01T00:00:00"], clock.parse_instant
    ) == [at()]


def test_parse_instant_accepts_only_valid_iso_timestamps(spark):
    expected = {
        "2024-01-01T01:30:00+01:30": at(),
        "2024-01-01T00:00:00.000001Z": at(microseconds=1),
        "2024-01-01 00:05": at(minutes=5),
        "2024-01-01T00:00:00,5-0100": at(hours=1, milliseconds=500),
        "20240101T020000+02": at(),
        "2024-01-01T03Z": at(hours=3),
        "2024-01-01T00:00:00.123456789": at(microseconds=123456),
        **dict.fromkeys(
            [
                "2024-01-01",
                "2024",
                "10:00:00",
                "2024-02-30T00:00:00Z",
                "2024-01-01T25:00:00Z",
            ]
        ),
        **dict.fromkeys(["2024-01-01T00:00:00 Europe/Oslo", "now", "", None]),
    }
    assert_maps(
        spark,
        "string",
        expected,
        lambda text: clock.parse_instant(text, require_time=True),
    )


def test_round_half_up_rounds_decimal_ties_away_from_zero(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        21.144999999999996: 21.15,
        1.004999: 1.0,
        1e300: 1e300,
        None: None,
    }
    assert_maps(
        spark, "double", expected, lambda value: numbers.round_half_up(value, 2)
    )


def test_pretty_size_switches_unit_at_10240(spark):
    expected = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_752: "11 kB",
        10_485_247: "10239 kB",
        10_485_248: "10 MB",
        2**60: "1048576 TB",
        None: None,
    }
    assert_maps(spark, "bigint", expected, numbers.pretty_size)


def test_six_decimals_rounds_the_binary_value(spark):
    rng = random.Random(1)
    values = [
        5.0078125,
        -1e-9,
        1234.5,
        *(float(f"{rng.uniform(-90, 90):.6f}5") for _ in range(500)),
    ]
    assert apply_to_values(spark, "double", values, numbers.six_decimals) == [
        f"{value:z.6f}" for value in values
    ]


def test_battery_band_lower_bounds_are_exclusive(spark):
    expected = {3501: "Good", 3500: "Fair", 3201: "Fair", 3200: "Low", None: None}
    assert_maps(spark, "int", expected, thresholds.battery_band)


def test_haversine_distance_handles_antimeridian_and_antipodes(spark):
    coordinates = [(0.0, 179.5, 0.0, -179.5), (10.0, 0.0, -10.0, 180.0)]
    pairs_df = make_df(spark, "a double, b double, c double, d double", coordinates)
    distances = [
        metres
        for (metres,) in rows(
            pairs_df.select(geo.haversine_distance_m("a", "b", "c", "d"))
        )
    ]
    assert distances == pytest.approx([111_194.93, 20_015_086.8])


def test_strict_json_parsing_detects_types_and_rejects_malformed_input(spark):
    expected = {
        **{
            "1": "number",
            "1.5": "number",
            "1e99": "number",
            '"1"': "string",
            "true": "boolean",
        },
        **{"null": "null", "[]": "array", ' {"a":1,"a":2} ': "object"},
        **dict.fromkeys(["", "1 2", "1,2", "{}]", "{'a':1}", None]),
    }
    assert_maps(
        spark,
        "string",
        expected,
        lambda text: json_values.json_type(json_values.parse_json_strict(text)),
    )
