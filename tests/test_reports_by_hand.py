"""Test reports against hand-computed values, including the row order that each report guarantees."""

from __future__ import annotations

from datetime import date

import pytest

from motelake.analytics import (
    climate,
    devices,
    gateways,
    inventory,
    payloads,
    radio_trials,
    signal,
)
from motelake.schema import RADIO_RECORD_SCHEMA, WEATHER_SCHEMA
from tests.building import EPOCH, at, readings, make_rows, make_df
from tests.comparing import assert_same_rows, rows

COLUMNS = (
    "time",
    "device_name",
    "dev_eui",
    "dev_place",
    "temperature",
    "humidity",
    "vdd",
    "rssi",
    "lora_snr",
)
INPUT_ROWS = [
    (at(hours=1), "a", "u1", "roof", 1.0, 1.1, 3500, -90, 1.0),
    (at(hours=2), "a", "u1", "roof", 1.01, 1.2, 3501, -90, None),
    (at(days=1), "a", "u1", "roof", None, None, None, -90, None),
    (at(days=7), "a", "u2", "roof", 7.25, 10.0, None, -91, 2.0),
    (at(), "b", "u3", "cellar", -0.25, 80.0, 3000, -60, None),
    (at(), "b", "u3", "cellar", -0.25, 80.0, 3000, -60, None),
    (EPOCH, None, None, None, None, 50.0, 3200, None, 9.0),
]
JANUARY_1 = date(2024, 1, 1)
JANUARY_2 = date(2024, 1, 2)
JANUARY_8 = date(2024, 1, 8)
NO_DATE = EPOCH.date()

EXPECTED = {
    inventory.total_records: [(7,)],
    inventory.distinct_counts: [(2, 2)],
    inventory.device_summary: [
        ("a", "roof", 4, JANUARY_1, JANUARY_8),
        ("b", "cellar", 2, JANUARY_1, JANUARY_1),
        (None, None, 1, NO_DATE, NO_DATE),
    ],
    climate.humidity_by_place: [
        ("cellar", 80.0, 80.0, 80.0),
        (None, 50.0, 50.0, 50.0),
        ("roof", 4.1, 1.1, 10.0),
    ],
    climate.daily_humidity: [
        (at(days=7), "roof", 10.0),
        (at(), "cellar", 80.0),
        (at(), "roof", 1.2),
        (EPOCH, None, 50.0),
    ],
    climate.daily_climate: [
        (at(days=7), "roof", 7.3, 10.0),
        (at(days=1), "roof", None, None),
        (at(), "cellar", -0.3, 80.0),
        (at(), "roof", 1.0, 1.2),
        (EPOCH, None, None, 50.0),
    ],
    climate.weekly_summary: [
        (at(days=7), "roof", 7.25, 10.0, 1),
        (at(), "cellar", -0.25, 80.0, 2),
        (at(), "roof", 1.01, 1.2, 3),
        (EPOCH.replace(year=1969, month=12, day=29), None, None, 50.0, 1),
    ],
    devices.battery_summary: [
        ("b", "cellar", at(), 3000, 3000),
        (None, None, EPOCH, 3200, 3200),
        ("a", "roof", at(hours=2), 3501, 3501),
    ],
    signal.signal_by_device: [
        ("b", "cellar", -60.0, None, 2),
        ("a", "roof", -90.3, 1.5, 4),
    ],
}


@pytest.fixture(scope="module")
def given(spark):
    return readings(spark, [dict(zip(COLUMNS, row)) for row in INPUT_ROWS])


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows_in_order(given, report):
    assert rows(report(given)) == EXPECTED[report]


def test_records_per_device_groups_by_dev_eui_and_sorts_by_count_descending(given):
    actual = rows(inventory.records_per_device(given))
    assert actual[:2] == [
        ("a", "u1", "roof", 3, JANUARY_1, JANUARY_2),
        ("b", "u3", "cellar", 2, JANUARY_1, JANUARY_1),
    ]
    assert_same_rows(
        actual[2:],
        [
            ("a", "u2", "roof", 1, JANUARY_8, JANUARY_8),
            (None, None, None, 1, NO_DATE, NO_DATE),
        ],
    )


def test_recent_readings_returns_latest_ten_with_deterministic_tie_breaking(spark):
    older = [{"time": at(hours=hour), "vdd": hour} for hour in range(9)]
    tied = make_rows("device_name", [None, "b", "B", "b"], time=at(days=1))
    actual = rows(
        inventory.recent_readings(readings(spark, older + tied)).select(
            "device_name", "battery_mv"
        )
    )
    assert actual == [
        ("B", None),
        ("b", None),
        ("b", None),
        (None, None),
        *(("a", hour) for hour in range(8, 2, -1)),
    ]


def test_device_health_board_uses_one_day_and_one_week_lookback_windows(spark):
    data = [
        {"time": at(days=1), "vdd": 3600, "rssi": -120, "acc_motion": 1},
        {"time": at(days=2), "vdd": 3501, "rssi": -101, "temperature": 1.0},
        {
            "time": at(days=2),
            "vdd": 3500,
            "rssi": -100,
            "lora_snr": 0.0,
            "acc_motion": 0,
        },
        {"time": at(days=7), "lora_snr": -0.5, "acc_motion": 2},
        {"time": at(days=7, microseconds=1), "device_name": "b", "temperature": 1.0},
        {"device_name": None},
    ]
    assert_same_rows(
        devices.device_health_board(readings(spark, data), at(days=8)),
        [
            ("a", at(days=7), True, 3500, "Fair", 3, 2, 1, 2),
            ("b", at(days=7, microseconds=1), False, None, None, 1, 0, 0, 0),
        ],
    )


def test_gateway_positions_are_distinct_sorted_and_exclude_null_coordinates(spark):
    data = [
        (None, 0.0, 0.0),
        ("g", 2.0, 1.0),
        ("g", 1.0, 9.0),
        ("g", 2.0, 1.0),
        ("g", 3.0, None),
        ("G", 5.0, 5.0),
    ]
    df = readings(
        spark,
        [
            dict(zip(("gateway_id", "gateway_latitude", "gateway_longitude"), row))
            for row in data
        ],
    )
    assert rows(gateways.gateway_positions(df)) == [data[5], data[2], data[1], data[0]]


def test_payload_key_profile_counts_only_top_level_keys_by_type(spark):
    data = [
        {"raw_object": '{"k": "first", "k": 1, "diag": {"k": true}}'},
        {"raw_object": '{"k": 2.5}', "device_name": "b", "time": at(days=1)},
        {"raw_object": '{"k": 3, "K": null}', "device_name": None, "time": EPOCH},
        *make_rows("raw_object", ['[{"k": 1}]', "{", None]),
    ]
    assert_same_rows(
        payloads.payload_key_profile(readings(spark, data)),
        [
            ("k", "number", 3, 2, EPOCH, at(days=1)),
            ("diag", "object", 1, 1, at(), at()),
            ("K", "null", 1, 0, EPOCH, EPOCH),
        ],
    )


def test_signal_weather_corr_joins_rain_observations_at_most_three_hours_old(spark):
    rain = [(0, 0.0), (1, 1.0), (1, 3.0), (2, None)]
    weather_df = make_df(
        spark,
        WEATHER_SCHEMA,
        [{"observed_at": at(hours=hour), "rain_rate": mm} for hour, mm in rain],
    )
    rssi_samples = [(-1, -1), (0, -80), (0.5, -82), (1, -90), (4, -92), (4.01, -1)]
    df = readings(
        spark,
        [{"time": at(hours=hour), "rssi": rssi} for hour, rssi in rssi_samples],
        gateway_id="g",
    )
    # Deviations from the mean are (6, 4, -4, -6) for RSSI and (-1, -1, 1, 1) for rain rate.
    assert_same_rows(
        signal.signal_weather_corr(df, weather_df),
        [("a", "g", 4, -81.0, -91.0, -20 / (104 * 4) ** 0.5)],
    )


def test_delivery_ratio_uses_frame_counter_range_across_all_settings(spark):
    frames = [
        (1, 10, 7),
        (1, 10, 9),
        (1, 12, None),
        (2, 13, None),
        (2, None, 5),
        (None, 99, 5),
    ]
    data = [
        {"log_file": "f", "addr": "0a", "test": test, "fcount": fcount, "sf": sf}
        for test, fcount, sf in frames
    ]
    result_df = radio_trials.delivery_ratio(make_df(spark, RADIO_RECORD_SCHEMA, data))
    assert_same_rows(
        result_df,
        [("f", "0a", 1, None, 7, 4, 2, 0.5), ("f", "0a", 2, None, None, 4, 1, 0.25)],
    )


def test_channel_profile_groups_by_utc_hour(spark):
    data = make_rows(
        "snr",
        [1, 2, 4, 13, None],
        timestamp="2024-01-01T00:30:00+01:00",
        rssi=-90,
        freq=1,
    )
    data += make_rows(
        "timestamp",
        ["2024-01-01T05:00:00", "2024-01-01", "2024-02-30T05:00:00Z", ""],
        sf=7,
    )
    result_df = radio_trials.build_channel_profile(
        make_df(spark, RADIO_RECORD_SCHEMA, data)
    )
    assert_same_rows(
        result_df,
        [(1, None, 23, 5, -90.0, 5.0, 3.0), (None, 7, 5, 1, None, None, None)],
    )
