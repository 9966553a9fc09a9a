"""A small synthetic dataset with far more edge cases than real data.

Values are drawn from small domains and timestamps cluster around every boundary the jobs use, so ties, duplicates,
null keys and off-by-one cases are common. Some readings are dated before 1970 or after their own arrival.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from motelake import schema
from tests.building import EPOCH, make_arrow_table

NOON = datetime(2025, 3, 3, 12)
REPORT_TIME = datetime(2025, 3, 3, 10, 10)
BOUNDARY_TIMES = [
    *(NOON + timedelta(minutes=30 * step) for step in range(-14, 8)),
    *(REPORT_TIME - timedelta(hours=hours) for hours in (0, 3, 24, 7 * 24)),
    datetime(2025, 3, 3),
    datetime(2025, 3, 2, 6, 30),
    datetime(2025, 2, 24),
    datetime(2024, 3, 3),
    EPOCH,
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 0, -1e-6, 1e-6, -3, 5, 10, 15.000001)
]

COLUMN_VALUES = {
    "device_name": ["bench-rig-01", "bench-rig-01", "a", "A", "a ", "", None],
    "dev_eui": ["02e0000000000001", "02e0000000000001", "", None],
    "dev_place": ["test hall", "é", "é", ' "x", y\r\n', "", None],
    "gateway_id": ["02a0000000000001", "a", "\U0001f4e1", "ａ", "", None],
    "dev_latitude": [52.0, 52.01, 52.1, None],
    "dev_longitude": [0.0, 0.02],
    "gateway_latitude": [
        52.0,
        52.0000004,
        52.0008,
        52.0016,
        52.0078125,
        -1e-9,
        0.0,
        91.0,
        None,
    ],
    "gateway_longitude": [0.0, 0.0, 0.01, 180.0, -180.0, None],
    "rssi": [-101, -100, -90, -61, None],
    "lora_snr": [-0.25, 0.0, 7.5, None],
    "data_rate": [0, 5, None],
    "frame_counter": [0, 1, 1, 2, 5, -(2**31), 2**31 - 1, None],
    "temperature": [
        1.005,
        21.1,
        21.1,
        21.1,
        21.2,
        21.2,
        21.2,
        21.35,
        22.0,
        20.0,
        20.5,
        None,
        None,
    ],
    "humidity": [1.15, 40.0, 41.0, None],
    "dewpoint": [1.0, 2.0, None],
    "vdd": [3200, 3201, 3500, 3501, None],
    "acc_motion": [0, 1, 50, 51, None],
    "x": [0, 1, None],
    "raw_object": [
        "{}",
        '{"co2": null, "door": "open", "waterleak": 1.0}',
        '{"waterleak": "1", "door": "Open", "diag": {"co2": 1, "waterleak": 1}}',
        '{"\\u0063o2" : [1], "waterleak" :10e-1, "": true}',
        '{"waterleak": 10}',
        '["co2"]',
        '{"co2": 1',
        None,
    ],
}


def write_edge_case_dataset(output_dir: Path, size: int = 600, seed: int = 0) -> str:
    """Write the five tables as Parquet, with ``size`` readings. All tables are empty if ``size`` is 0."""
    choice = random.Random(seed).choice

    def random_timestamp() -> datetime:
        return choice(BOUNDARY_TIMES) + choice(TIME_OFFSETS)

    def make_reading() -> dict:
        return {
            "time": random_timestamp(),
            **{column: choice(values) for column, values in COLUMN_VALUES.items()},
        }

    stored_readings = [make_reading() for _ in range(size * 5 // 6)]
    stored_readings += [choice(stored_readings) for _ in range(size // 6)]

    def make_arrival(index: int) -> dict:
        row = choice([make_reading(), make_reading(), choice(stored_readings)])
        lateness = timedelta(hours=choice([0, 0, 1, 3, 3, 5, -30])) + choice(
            TIME_OFFSETS
        )
        return {
            **row,
            "arrival_id": index * 7919 % 10007,
            "arrived_at": row["time"] + lateness,
        }

    def make_log_line(index: int) -> dict:
        row = choice([make_reading(), choice(stored_readings)])
        document = {
            "_date": row["time"].isoformat(),
            "deviceName": row["device_name"],
            "devEUI": row["dev_eui"],
            "fCnt": row["frame_counter"],
            "_devLocation": {"place": row["dev_place"]},
            "rxInfo": [
                {
                    "gatewayID": choice(COLUMN_VALUES["gateway_id"]),
                    "rssi": choice(COLUMN_VALUES["rssi"]),
                }
                for _ in "abc"
            ],
            "object": {
                name: row[name]
                for name in ("temperature", "humidity", "dewpoint", "vdd")
            },
        }
        malformed_lines = ["{", "[]", '{"fCnt":"many"}'] if index % 3 else []
        line = choice([json.dumps(document)] * 20 + ["", "{}"] + malformed_lines)
        return {
            "line_id": index * 1000 - 50_000,
            "log_file": f"{index % 3}.log",
            "line": line,
        }

    def make_radio_record() -> dict:
        timestamp = choice(
            [random_timestamp().isoformat() + choice(["", "Z", "-05:30"])] * 5
            + ["", "unset", None]
        )
        numeric_fields = {
            name: choice([-2, 1, 1, 2, 9, None])
            for name in ("rssi", "snr", "fcount", "test", "freq", "sf")
        }
        return {
            "log_file": choice(["a", "A"]),
            "addr": choice(["1", "", None]),
            "timestamp": timestamp,
            **numeric_fields,
        }

    tables = {
        "sensor_data": (schema.READING_SCHEMA, stored_readings),
        "incoming_readings": (
            schema.ARRIVAL_SCHEMA,
            map(make_arrival, range(size // 2)),
        ),
        "uplink_log": (schema.LOG_LINE_SCHEMA, map(make_log_line, range(size // 2))),
        "radio_records": (
            schema.RADIO_RECORD_SCHEMA,
            [make_radio_record() for _ in range(size)],
        ),
        "weather_obs": (
            schema.WEATHER_SCHEMA,
            [
                {
                    "observed_at": choice(BOUNDARY_TIMES),
                    "rain_rate": choice([0.0, 0.1, 2.5, None]),
                }
                for _ in range(size // 40)
            ],
        ),
    }
    for name, (table_schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(table_schema, rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
