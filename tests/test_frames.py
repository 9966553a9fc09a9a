"""Tests for the frame parser. All inline log lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from motelake.ingest.frames import summarize_log_quality, parse_frames
from motelake.ingest.receptions import gateway_reception_stats
from motelake.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FRAME_FIELDS,
    READING_COLUMNS,
    READING_SCHEMA,
    STRING,
)
from tests.building import EPOCH, frame, make_log_lines
from tests.comparing import assert_same_rows, data_dir, records, rows

FULL_FRAME = {
    "_date": "2024-01-03T10:07:00.250Z",
    "_timestamp": 1704276420250,
    "_redundancy": 2,
    "_topic": "up/mote-1",
    "applicationName": "demo",
    "deviceName": "mote-1",
    "devEUI": "00000000000000a1",
    "_devLocation": {
        "latitude": 45.25,
        "longitude": 5.75,
        "altitude": 300,
        "place": "roof",
    },
    "rxInfo": [
        {
            "gatewayID": "gw-a",
            "rssi": -108,
            "loRaSNR": -2.5,
            "location": {"latitude": 45.125, "longitude": 5.5, "altitude": 220},
        },
        {"gatewayID": "gw-b", "rssi": -70, "loRaSNR": 9.0},
    ],
    "txInfo": {"frequency": 2425000000, "dr": 5},
    "adr": True,
    "fCnt": 41,
    "fPort": 5,
    "data": "AQDX",
    "object": {
        "temperature": 21.5,
        "humidity": 48,
        "vdd": 3590,
        "accMotion": 3,
        "x": 1,
        "y": -2,
        "light": 120,
    },
}

LINES_BY_OUTCOME = {
    "valid": [
        "{}",
        ' \t{"fCnt": 1} ',
        '{"addr":"0a","rssi":-90,"timestamp":"2024-01-03T10:00:00Z"}',
        '{"rxInfo":[{}, null, 7, {"location": null, "rssi": "loud"}]}',
        '{"tags":{"object":null,"rxInfo":[]}}',
        '{"object":null,"object":{}}',
        '{"_date":"2024-01-03T10:00:00Z","_timestamp":null}',
        '{"deviceName":"{not json}","data":"[1]"}',
        '{"_misfit":"x","object":{"_misfit":1}}',
        '{"fCnt":2147483647.4}',
    ],
    "blank": ["", " \t ", " 　"],
    "bad_json": [
        '{"deviceName":',
        '{"_timestamp":1} junk',
        '{"_timestamp":1}{"_timestamp":2}',
        '{"_timestamp":1},{"_timestamp":2}',
        '{"_timestamp":1}]} junk',
        '{"_timestamp":1},',
        "{'deviceName':'a'}",
        '{"fCnt":01}',
        '{"fCnt":1,}',
        '{"unknown":[1,}',
        "2024-01-03 collector restarted",
    ],
    "bad_shape": [
        "[1,2]",
        "[{}]",
        "null",
        '"keepalive"',
        '""',
        "17",
        '{"rxInfo":[]}',
        '{"rxInfo":{}}',
        '{"rxInfo":[null]}',
        '{"rxInfo":[{"location":null}]}',
        '{"object":null}',
        '{"object":"{}"}',
        '{"object":"\\u007b}"}',
        '{"object":"{\\"vdd\\":1}"}',
        '{"\\u006fbject":null}',
        '{"object":{},"object":null}',
        '{"txInfo":""}',
        '{"_devLocation":[],"fCnt":"many"}',
    ],
    "bad_value": [
        '{"_timestamp":null}',
        '{"_timestamp":"1704276420250"}',
        '{"_timestamp":1e30}',
        '{"_timestamp":999999999999999}',
        '{"_date":"soon"}',
        '{"_date":"2024"}',
        '{"_date":"\\"2024-01-01T00:00:00Z\\""}',
        '{"_date":20240103}',
        '{"_date":"2024-02-30T00:00:00Z"}',
        '{"fCnt":3000000000}',
        '{"fCnt":2147483647.5}',
        '{"fCnt":"3.5"}',
        '{"fCnt":true}',
        '{"fCnt":""}',
        '{"adr":"true"}',
        '{"adr":1}',
        '{"deviceName":{"first":"a"}}',
        '{"object":{"temperature":"warm"}}',
        '{"object":{"temperature":"1d"}}',
        '{"object":{"temperature":1e999}}',
        '{"object":{"vdd":[3300]}}',
    ],
}


def parse_lines(spark, *lines, **options) -> list[dict]:
    return records(
        parse_frames(make_log_lines(spark, lines), **options).orderBy("line_id")
    )


def test_outcome_is_first_failed_validation(spark):
    expected = {
        line: outcome for outcome, lines in LINES_BY_OUTCOME.items() for line in lines
    }
    assert {
        row["line"]: row["outcome"] for row in parse_lines(spark, *expected)
    } == expected


def test_parses_frame_into_reading_using_first_gateway(spark):
    [row] = parse_lines(spark, json.dumps(FULL_FRAME))
    assert (row["gateway_id"], row["rssi"], row["gateway_altitude"]) == (
        "gw-a",
        -108,
        220.0,
    )
    assert (row["frequency"], row["humidity"], row["dewpoint"]) == (
        2425000000,
        48.0,
        None,
    )
    assert json.loads(row["raw_object"]) == FULL_FRAME["object"]
    parsed_df = parse_frames(make_log_lines(spark, [])).select(*READING_COLUMNS)
    assert parsed_df.schema.simpleString() == READING_SCHEMA.simpleString()


def test_date_takes_precedence_over_timestamp(spark):
    expected = {
        '{"_date":"2024-01-03T11:00:00+01:00","_timestamp":5}': datetime(
            2024, 1, 3, 10
        ),
        '{"_date":"2024-01-03"}': datetime(2024, 1, 3),
        '{"_date":"2024-01-03T11:00:00"}': datetime(2024, 1, 3, 11),
        '{"_date":"","_timestamp":1704276420250}': datetime(
            2024, 1, 3, 10, 7, 0, 250000
        ),
        '{"_date":null,"_timestamp":1.5}': EPOCH + timedelta(microseconds=1500),
        "{}": EPOCH,
    }
    assert {
        row["line"]: row["time"] for row in parse_lines(spark, *expected)
    } == expected


def test_require_time_rejects_frame_without_time(spark):
    parsed_rows = parse_lines(spark, "{}", '{"_timestamp":0}', require_time=True)
    assert [row["outcome"] for row in parsed_rows] == ["bad_value", "valid"]


def test_casts_values_to_column_types(spark):
    [row] = parse_lines(
        spark,
        '{"deviceName":17,"devEUI":true,"data":" a\\u00e9\\n","fCnt":1,"fCnt":2,'
        '"object":{"vdd":3600.5,"x":"36","y":-2.5,"z":1e2,"temperature":"-7.25","humidity":null}}',
    )
    assert [row[name] for name in ("device_name", "dev_eui", "raw_data")] == [
        "17",
        "true",
        " aé\n",
    ]
    assert [row[name] for name in ("frame_counter", "vdd", "x", "y", "z")] == [
        2,
        3601,
        36,
        -3,
        100,
    ]
    assert (row["temperature"], row["humidity"]) == (-7.25, None)


def test_both_parsers_format_numbers_in_string_columns_identically(spark):
    expected_strings = {
        "10": "10",
        "10.0": "10.0",
        "1e2": "100.0",
        "-0.50": "-0.5",
        "9" * 42: "9" * 42,
    }
    template = (
        '{"deviceName":#,"_devLocation":{"place":#},"rxInfo":[{"gatewayID":#}%s]}'
    )
    lines = [
        template.replace("#", number) % extra_entry
        for number in expected_strings
        for extra_entry in ("", ",7")
    ]
    actual = [
        (row["device_name"], row["dev_place"], row["gateway_id"])
        for row in parse_lines(spark, *lines)
    ]
    assert actual == [
        (text,) * 3 for text in expected_strings.values() for _ in range(2)
    ]


def test_log_quality_summary_counts_every_line(spark):
    lines_df = make_log_lines(spark, ["{}", frame(), "", "junk", "[]", '{"adr":0}'])
    assert rows(summarize_log_quality(parse_frames(lines_df))) == [
        ("a.log", 6, 2, 1, 1, 1, 1, 1, 33.33)
    ]


def test_gateway_stats_aggregate_all_receptions(spark):
    def make_frame_with_receptions(*receptions):
        return frame(
            rxInfo=[
                {"gatewayID": gateway, "rssi": rssi} for gateway, rssi in receptions
            ]
        )

    lines = [
        make_frame_with_receptions(("a", -90), ("b", -80), ("a", -70)),
        make_frame_with_receptions(("b", -60), ("a", -60), (7, -10)),
        make_frame_with_receptions(("c", "-50"), ("c", None)),
        frame(rxInfo=[{}, "noise", {"gatewayID": "b", "rssi": -100.5}]),
        make_frame_with_receptions(("a", "loud")),
    ]
    expected = [
        ("a", 2, 1, 2, 0, -65.0),
        ("b", 3, 1, 2, 1, -240.5 / 3),
        ("c", 1, 1, 0, 1, None),
    ]
    assert_same_rows(gateway_reception_stats(make_log_lines(spark, lines)), expected)


class ConversionError(Exception):
    """Raised when a value cannot be converted to its column's type."""


def reference_convert(value, data_type):
    if value is None or (data_type == BOOLEAN and isinstance(value, bool)):
        return value
    if isinstance(value, (dict, list)) or data_type == BOOLEAN:
        raise ConversionError
    if data_type == STRING:
        return value if isinstance(value, str) else json.dumps(value)
    pattern = (
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
        if data_type == DOUBLE
        else r" *[+-]?\d+ *"
    )
    if isinstance(value, bool) or (
        isinstance(value, str) and not re.fullmatch(pattern, value, re.ASCII)
    ):
        raise ConversionError
    if data_type == DOUBLE:
        number, limit = float(value), math.inf
    else:
        number = int(Decimal(value).to_integral_value(ROUND_HALF_UP))
        limit = 2 ** (63 if data_type == BIGINT else 31)
    if not -limit <= number < limit:
        raise ConversionError
    return number


def reference_parse_time(document: dict) -> datetime:
    try:
        if document.get("_date") not in (None, ""):
            parsed = datetime.fromisoformat(document["_date"])
            return (
                parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
            )
        if isinstance(document.get("_timestamp"), bool):
            raise ConversionError
        return EPOCH + timedelta(milliseconds=document.get("_timestamp", 0))
    except (TypeError, ValueError, OverflowError) as error:
        raise ConversionError from error


def reference_parse_frame(line: str) -> dict:
    """Parse one line in plain Python, as a reference implementation of the frame format."""
    if not line.strip():
        return {"outcome": "blank"}
    try:
        document = json.loads(line.strip())
    except ValueError:
        return {"outcome": "bad_json"}
    raw_values = {}
    for field in FRAME_FIELDS:
        *parents, key = field.json_path.replace("[0]", "").split(".")[1:]
        node = document
        for name in parents:
            node = (
                node.get(name, [{}] if name == "rxInfo" else {})
                if isinstance(node, dict)
                else None
            )
            if name == "rxInfo":
                node = node[0] if isinstance(node, list) and node else None
        if not isinstance(node, dict):
            return {"outcome": "bad_shape"}
        raw_values[field] = node.get(key)
    try:
        values = {
            field.column: reference_convert(value, field.data_type)
            for field, value in raw_values.items()
        }
        return {
            "outcome": "valid",
            "time": reference_parse_time(document),
            **values,
            "raw_object": document.get("object", {}),
        }
    except ConversionError:
        return {"outcome": "bad_value"}


def assert_matches_reference_parser(parsed_rows: list[dict]) -> None:
    for row in parsed_rows:
        expected = reference_parse_frame(row["line"])
        if row["outcome"] == "valid":
            row["raw_object"] = json.loads(row["raw_object"])
        assert {name: row[name] for name in expected} == expected, row["line"]


EDGE_CASE_VALUES = st.sampled_from(
    [
        None,
        True,
        False,
        0,
        -3,
        2**31,
        2**63,
        2.5,
        -0.5,
        "",
        "12",
        " 12 ",
        "1.5",
        "1e2",
        "null",
        "{}",
        "[1]",
        'a"b\\é',
    ]
    + [
        10.0,
        [],
        [{}],
        [None],
        [[]],
        {},
        {"rssi": 1},
        {"location": None},
        "2024-01-03T10:00:00-05:30",
    ]
)
JSON_PATHS = st.sampled_from(
    [field.json_path for field in FRAME_FIELDS]
    + ["$._devLocation", "$.rxInfo[0]", "$.rxInfo[0].location", "$.txInfo", "$.object"]
    + [
        "$._date",
        "$._date",
        "$._timestamp",
        "$._timestamp",
        "$.rxInfo",
        "$.rxInfo[1]",
        "$.rxInfo[1].rssi",
        "$.other",
    ]
)


@st.composite
def damaged_lines(draw) -> str:
    document = json.loads(json.dumps(FULL_FRAME))
    for path in sorted(
        draw(st.sets(JSON_PATHS, max_size=3)),
        key=lambda path: (len(path), path),
        reverse=True,
    ):
        *parents, key = [
            int(segment) if segment.isdigit() else segment
            for segment in re.findall(r"\w+", path)
        ]
        node = document
        for name in parents:
            node = node[name]
        if isinstance(key, str) and draw(st.integers(0, 3)) == 0:
            node.pop(key, None)
        else:
            node[key] = draw(EDGE_CASE_VALUES)
    line = json.dumps(
        document, separators=draw(st.sampled_from([(",", ":"), (" , ", " : ")]))
    )
    return line[: draw(st.sampled_from([None] * 18 + [-1, 40]))] + draw(
        st.sampled_from([""] * 18 + [" ", "]", "{}"])
    )


DETERMINISTIC_SETTINGS = settings(
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[*HealthCheck],
)


@settings(DETERMINISTIC_SETTINGS, max_examples=6)
@given(st.lists(damaged_lines(), min_size=250, max_size=250))
def test_fuzzed_frames_match_reference_parser(spark, lines):
    assert_matches_reference_parser(parse_lines(spark, *lines))


@settings(DETERMINISTIC_SETTINGS, max_examples=3)
@given(st.lists(damaged_lines(), min_size=250, max_size=250))
def test_string_frame_counter_does_not_affect_other_columns(spark, lines):
    as_number, as_string = (
        [
            row | {"line": None} if row["outcome"] == "valid" else row["outcome"]
            for row in parse_lines(spark, *modified)
        ]
        for modified in (
            [f'{line[:-1]},"fCnt":{value}}}' for line in lines]
            for value in ("7", '"7"')
        )
    )
    assert as_number == as_string


def test_recorded_log_matches_reference_parser(spark):
    assert_matches_reference_parser(
        records(
            parse_frames(spark.read.parquet(f"{data_dir('sf0.01')}/uplink_log.parquet"))
        )
    )
