"""Helpers for comparing Spark results with expected rows, or with DuckDB SQL over the same tables."""

from __future__ import annotations

import io
import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "sensor_data",
    "incoming_readings",
    "uplink_log",
    "radio_records",
    "weather_obs",
)


def data_dir(name: str) -> str:
    """Return the path of a dataset directory under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_duckdb(dataset_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = f"{dataset_dir}/{table}.parquet"
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{pattern}'")
        return connection.sql(query).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows in order, as dicts with naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in order, as tuples with naive UTC datetimes."""
    return [tuple(record.values()) for record in records(result)]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual_rows, expected_rows = (
        sorted(rows(side) if isinstance(side, DataFrame) else side, key=_sort_key)
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, dataset_dir: str, query: str
) -> None:
    """Assert that the result matches the query's columns, types and rows. Payloads are compared as JSON values."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(dataset_dir, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(
        _with_canonical_payloads(actual), _with_canonical_payloads(expected)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue().partition("== Initial Plan ==")[0]


def get_broadcast_plans(df: DataFrame) -> list[str]:
    """Return the subtree of the executed plan rooted at each ``BroadcastExchange``."""
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line)
        for line in get_executed_plan(df).splitlines()
    ]
    plans = []
    for start, (depth, line) in enumerate(nodes):
        if "BroadcastExchange" in line:
            end = next(
                (i for i in range(start + 1, len(nodes)) if nodes[i][0] <= depth),
                len(nodes),
            )
            plans.append(
                "\n".join(subtree_line for _, subtree_line in nodes[start:end])
            )
    return plans


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _with_canonical_payloads(table: pa.Table) -> list[tuple]:
    table_records = records(table)
    for record in table_records:
        if (record.get("raw_object") or "").endswith("}"):
            record["raw_object"] = json.dumps(
                json.loads(record["raw_object"], parse_int=float), sort_keys=True
            )
    return [tuple(record.values()) for record in table_records]


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_values, [round(value, 6) for value in doubles], doubles


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
