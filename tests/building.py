"""Builders for small test inputs. All names, locations and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motelake.schema import ARRIVAL_SCHEMA, LOG_LINE_SCHEMA, READING_SCHEMA

# A Monday at midnight.
START = datetime(2024, 1, 1)
EPOCH = datetime(1970, 1, 1)


def at(**offset: float) -> datetime:
    """Return ``START`` plus the given offset as a naive UTC datetime."""
    return START + timedelta(**offset)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table, filling missing columns with null and treating naive datetimes as UTC."""
    rows = [
        {
            name: value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts, or from tuples with a value for every column."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def readings(spark: SparkSession, rows: Iterable[dict], **common_fields) -> DataFrame:
    """Build readings for device ``a`` on the ``roof`` at ``START``, unless overridden by ``common_fields`` or a row."""
    defaults = {"time": START, "device_name": "a", "dev_place": "roof", **common_fields}
    return make_df(spark, READING_SCHEMA, ({**defaults, **row} for row in rows))


def arrivals(
    spark: SparkSession, rows: Iterable[dict], first_id: int = 0, **common_fields
) -> DataFrame:
    """Build arrivals like :func:`readings`. By default, IDs are sequential and ``arrived_at`` equals ``time``."""
    defaults = {"time": START, "device_name": "a", "dev_place": "roof", **common_fields}
    reading_rows = ({**defaults, **row} for row in rows)
    arrival_rows = (
        {"arrival_id": arrival_id, "arrived_at": row["time"], **row}
        for arrival_id, row in enumerate(reading_rows, first_id)
    )
    return make_df(spark, ARRIVAL_SCHEMA, arrival_rows)


def make_rows(column: str, values: Iterable, **common_fields) -> list[dict]:
    """Build one row per value of ``column``."""
    return [{column: value, **common_fields} for value in values]


def make_log_lines(
    spark: SparkSession, lines: Iterable[str], log_file: str = "a.log"
) -> DataFrame:
    """Build a DataFrame of lines from one log file, numbered from 1."""
    return make_df(
        spark,
        LOG_LINE_SCHEMA,
        ((line_id, log_file, line) for line_id, line in enumerate(lines, 1)),
    )


def frame(time: datetime = START, **fields) -> str:
    """Serialize a valid frame as a JSON log line."""
    return json.dumps({"_date": f"{time.isoformat()}Z", "deviceName": "a", **fields})
