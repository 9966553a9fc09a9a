"""Ad-hoc Spark SQL over the readings, their rollup and the views."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from itertools import combinations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from motelake.analytics.climate import daily_summary
from motelake.functions.clock import BUCKET_ORIGIN, to_epoch_micros
from motelake.rollups.hourly import hourly_rollup
from motelake.session import configure_session
from motelake.store import SensorStore
from motelake.store.sensor_store import (
    HOURLY_TABLE,
    LATEST_VIEW,
    LATEST_VIEW_SQL,
    READINGS_TABLE,
)

logger = logging.getLogger(__name__)

DAILY_VIEW = "daily_summary"

# Maps a table name to a half-open [start, end) time range. None leaves that side unbounded.
TimeRanges = Mapping[str, tuple[datetime | None, datetime | None]]

# Interval arguments arrive as strings like INTERVAL '01:30' HOUR TO MINUTE, which only cast to the matching type.
_INTERVAL_UNIT_PAIRS = combinations(("DAY", "HOUR", "MINUTE", "SECOND"), 2)
_WIDTH_CAST_EXPRS = (
    *(
        f"try_cast(width AS INTERVAL {start_unit} TO {end_unit})"
        for start_unit, end_unit in _INTERVAL_UNIT_PAIRS
    ),
    """try_cast(if(lower(width) RLIKE 'month|year', NULL, replace(width, "'")) AS INTERVAL)""",
)
_WIDTH_MICROS_SQL = f"coalesce({', '.join(f'unix_micros(timestamp_micros(0) + {expr})' for expr in _WIDTH_CAST_EXPRS)})"

# time_bucket('15 minutes', time) or time_bucket(INTERVAL '1 hour', time). Spark inlines it and constant-folds the width.
_TIME_BUCKET_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width STRING, instant TIMESTAMP) RETURNS TIMESTAMP
RETURN timestamp_micros(unix_micros(instant) - pmod(
    unix_micros(instant) - {to_epoch_micros(BUCKET_ORIGIN)},
    if({_WIDTH_MICROS_SQL} > 0, {_WIDTH_MICROS_SQL}, raise_error('time_bucket needs a positive width of fixed length'))
))
"""


def register_daily_summary(readings: DataFrame) -> DataFrame:
    """Register the ``daily_summary`` temp view and return it."""
    daily_summary(readings).createOrReplaceTempView(DAILY_VIEW)
    return readings.sparkSession.table(DAILY_VIEW)


def register_readings(readings: DataFrame) -> None:
    """Register temp views over a readings DataFrame, using the same table and view names as a store."""
    tables = {READINGS_TABLE: readings, HOURLY_TABLE: hourly_rollup(readings)}
    _register_views(readings.sparkSession, tables, {LATEST_VIEW: LATEST_VIEW_SQL})


def register_store(store: SensorStore, ranges: TimeRanges | None = None) -> None:
    """Register a snapshot of the store's tables, its saved views and the ``time_bucket`` function for SQL.

    A table in ``ranges`` is filtered to that range, including in views, and its other partitions are not listed.
    Tables partitioned by day also expose ``chunk_date``. A view that no longer resolves is skipped with a warning.
    """
    for name, reason in _register_views(
        store.spark, _read_tables(store, ranges or {}), store.saved_views()
    ).items():
        logger.warning("The view %s is left out: %s", name, reason)


def run_sql(
    store: SensorStore, statement: str, ranges: TimeRanges | None = None
) -> DataFrame:
    """Run a SQL ``statement`` against the store's current data, optionally restricted to ``ranges``."""
    register_store(store, ranges)
    return store.spark.sql(statement)


def time_range_for_all_tables(
    store: SensorStore, start: datetime | None, end: datetime | None
) -> TimeRanges:
    """Return the same time range for every table that has a time column."""
    return {
        name: (start, end)
        for name, table in store.tables().items()
        if table.time_column
    }


def save_view(store: SensorStore, name: str, statement: str) -> None:
    """Save a view. Reject it if it is invalid, shadows a table, or breaks a valid view (e.g. a circular dependency)."""
    tables = _read_tables(store, {})
    saved_views = store.saved_views()
    if name.lower() in (*tables, DAILY_VIEW):
        raise ValueError(f"The name {name!r} is taken.")
    already_invalid = _register_views(store.spark, tables, saved_views).keys() - {name}
    for view, reason in _register_views(
        store.spark, tables, {**saved_views, name: statement}
    ).items():
        if view not in already_invalid:
            raise ValueError(f"The view {view} would not work: {reason}")
    store.save_view(name, statement)


def _read_tables(store: SensorStore, ranges: TimeRanges) -> dict[str, DataFrame]:
    tables = store.tables()
    if invalid_names := [
        name for name in ranges if name not in tables or not tables[name].time_column
    ]:
        raise ValueError(f"There is no table with a time among {invalid_names}.")
    return {
        name: (
            table.scan(*ranges.get(name, (None, None)), with_day=True)
            if table.time_column
            else table.read()
        )
        for name, table in tables.items()
    }


def _register_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], views: Mapping[str, str]
) -> dict[str, str]:
    """Register the tables, then the views in dependency order. Return the error for each view that fails to resolve."""
    configure_session(spark).sql(_TIME_BUCKET_DDL)
    for name in views:
        spark.catalog.dropTempView(name)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    register_daily_summary(tables[READINGS_TABLE])
    pending = list(views)
    while True:
        failures = {}
        for name in pending:
            try:
                spark.sql(f"SELECT * FROM ({views[name]}\n)").createOrReplaceTempView(
                    name
                )
            except AnalysisException as exc:
                failures[name] = exc.getMessage().partition("\n")[0]
        if len(failures) == len(pending):
            return failures
        pending = list(failures)
