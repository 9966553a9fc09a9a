"""Build, refresh, validate and query the hourly rollup."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    as_utc,
    ceil_timestamp,
    floor_timestamp,
    from_micros,
    in_time_range,
    duration_micros,
    time_bucket,
)
from motelake.functions.numbers import round_half_up
from motelake.functions.ordering import descending_order
from motelake.operators.joins import null_safe_join
from motelake.schema import HOURLY_KEYS
from motelake.store import Mark, SensorStore, Table
from motelake.store.listings import ManifestEntry
from motelake.store.table import ConcurrentModificationError

# A scheduled refresh covers the hours between now - start offset and now - end offset.
REFRESH_START_OFFSET = timedelta(hours=3)
REFRESH_END_OFFSET = timedelta(hours=1)

HOURLY_MEASURES = (
    *(
        f"{statistic}({measure}) AS {statistic}_{measure}"
        for measure in ("temperature", "humidity")
        for statistic in ("avg", "min", "max")
    ),
    "avg(vdd) AS avg_battery",
    "count(*) AS reading_count",
)
_SOURCE_COLUMNS = ("time", "device_name", "dev_place", "temperature", "humidity", "vdd")
# Streams, refreshes and backfills can write the rollup concurrently, so a write is retried on a commit conflict.
_MAX_RETRIES = 3


@dataclass(frozen=True)
class RollupCheck:
    """The hour range of a stored rollup and its ``missing``, ``stale`` or ``frozen`` buckets.

    A bucket is frozen if its day was dropped by retention and later received new readings. It keeps its existing
    aggregates because recomputing them would use incomplete data.
    """

    first_hour: datetime | None
    last_hour: datetime | None
    differences: DataFrame


class _AffectedHours:
    """The distinct hours in a set of rows. Safe to collect, since the time range bounds their number."""

    def __init__(self, rows: DataFrame):
        self.starts = sorted(
            row[0]
            for row in rows.select(F.unix_micros(time_bucket(HOUR)))
            .distinct()
            .collect()
        )
        self.sections = {
            (start.date(), start.hour) for start in map(from_micros, self.starts)
        }
        self.days = {day for day, _ in self.sections}

    def hold(self, time_col: str) -> Column:
        """Return a predicate that is true when ``time_col`` falls in an affected hour."""
        starts = ", ".join(map(str, self.starts))
        return F.expr(
            f"unix_micros({time_col}) - pmod(unix_micros({time_col}), {duration_micros(HOUR)}) IN ({starts})"
        )

    def folders(self, table: Table) -> list[ManifestEntry]:
        """Return the table's manifest entries for the affected days."""
        return table.folders(lambda day: day in self.days)

    def readings(self, store: SensorStore) -> DataFrame:
        """Return the stored readings for the affected hours. The lower bound enables Parquet predicate pushdown."""
        readings_df = store.readings.read(self.folders(store.readings))
        return readings_df.filter(
            in_time_range("time", from_micros(self.starts[0]), None) & self.hold("time")
        )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Compute unrounded climate and battery statistics per hour, device and place."""
    buckets = readings.groupBy(
        time_bucket(HOUR).alias("hour"), "device_name", "dev_place"
    )
    return buckets.agg(*map(F.expr, HOURLY_MEASURES))


def rebuild_hourly(store: SensorStore, readings: DataFrame | None = None) -> None:
    """Rebuild the entire rollup from ``readings``, which defaults to the stored readings.

    This also removes hours whose readings were dropped by retention; a refresh with ``start_offset=None`` keeps them.
    """
    store.hourly.overwrite(
        hourly_rollup(store.readings.read() if readings is None else readings)
    )


def refresh_hourly(
    store: SensorStore,
    as_of: datetime | None = None,
    start_offset: timedelta | None = REFRESH_START_OFFSET,
    end_offset: timedelta = REFRESH_END_OFFSET,
) -> None:
    """Recompute the complete hours between ``as_of - start_offset`` and ``as_of - end_offset``.

    If ``start_offset`` is None, the window has no lower bound. Only the affected day partitions are read and
    rewritten, and their other hours are preserved. Hours whose readings were dropped by retention keep their rollup.
    """
    as_of = as_utc(as_of)
    start = (
        as_utc(datetime.min)
        if start_offset is None
        else ceil_timestamp(as_of - start_offset, HOUR)
    )
    end = floor_timestamp(as_of - end_offset, HOUR)
    in_window = in_time_range("hour", start, end)

    def rewrite_partitions() -> None:
        partitions = store.hourly.folders(
            lambda day: start.date() <= day <= (end - HOUR).date()
        )
        store.hourly.replace(
            partitions,
            _recompute_buckets(
                store,
                store.hourly.read(partitions),
                in_window,
                store.readings.scan(start, end),
            ),
        )

    if start < end:
        _run_with_retries(rewrite_partitions)


def backfill_hourly(
    store: SensorStore, late_rows: DataFrame, mark: Mark | None = None
) -> None:
    """Recompute only the hours affected by ``late_rows`` and record ``mark``.

    The rows must already be in the readings table. For days dropped by retention, missing buckets are created and
    existing ones stay frozen.
    """
    hours = _AffectedHours(late_rows)

    def rewrite_partitions() -> None:
        partitions = hours.folders(store.hourly)
        updated_df = _recompute_buckets(
            store,
            store.hourly.read(partitions),
            hours.hold("hour"),
            hours.readings(store),
        )
        store.hourly.replace(partitions, updated_df, mark)

    if hours.sections:
        _run_with_retries(rewrite_partitions)


def update_open_hours(
    store: SensorStore,
    new_rows: DataFrame,
    waiting: Callable[[], DataFrame] | None = None,
) -> None:
    """Like :func:`backfill_hourly`, but for a stream that updates the same few hours in every micro-batch.

    Those hours are written to separate files to avoid rewriting the rest of the day each time. ``waiting`` returns
    the stored readings that must not be counted yet, and is called again after a conflict with a concurrent backfill.
    """
    hours = _AffectedHours(new_rows)

    def recompute(existing_df: DataFrame) -> DataFrame:
        readings = hours.readings(store).select(*_SOURCE_COLUMNS)
        if waiting is not None:
            readings = readings.exceptAll(
                waiting().filter(hours.hold("time")).select(*_SOURCE_COLUMNS)
            )
        return _recompute_buckets(store, existing_df, hours.hold("hour"), readings)

    _run_with_retries(lambda: store.hourly.revise(hours.sections, recompute))


def append_and_backfill(
    store: SensorStore, late_rows: DataFrame, mark: Mark
) -> DataFrame:
    """Append readings of any age and backfill their hours. Idempotent for the same ``mark``.

    Returns the rollup with each bucket's ``late_readings`` count and ``status``: ``unchanged`` if it has no late
    readings, otherwise ``created``, ``updated``, or ``frozen`` if its day has expired and its aggregates exclude them.
    """
    existing_keys = store.hourly.read().select(
        *HOURLY_KEYS, F.lit(True).alias("existed")
    )
    store.append(late_rows, mark)
    backfill_hourly(store, late_rows)
    late_counts = hourly_rollup(late_rows).select(
        *HOURLY_KEYS, F.col("reading_count").alias("late_readings")
    )
    status = (
        F.when(F.col("late_readings").isNull(), "unchanged")
        .when(F.col("existed").isNull(), "created")
        .when(_is_expired(store), "frozen")
        .otherwise("updated")
    )
    affected_df = null_safe_join(late_counts, existing_keys, HOURLY_KEYS, "left")
    return null_safe_join(store.hourly.read(), affected_df, HOURLY_KEYS, "left").select(
        *store.hourly.schema.names,
        F.coalesce("late_readings", F.lit(0)).alias("late_readings"),
        status.alias("status"),
    )


def check_rollup(store: SensorStore) -> RollupCheck:
    """Reconcile each rollup bucket's count against the stored readings without modifying either table."""
    hourly_df = store.hourly.read()
    raw_df = store.readings.read().select(
        time_bucket(HOUR).alias("hour"),
        "device_name",
        "dev_place",
        F.lit(1).alias("raw"),
        F.lit(0).alias("rolled"),
    )
    is_expired = _is_expired(store)
    status = (
        F.when(F.col("rolled_up_count") == 0, "missing")
        .when(is_expired, "frozen")
        .otherwise("stale")
    )
    differences = (
        raw_df.union(hourly_df.select(*HOURLY_KEYS, F.lit(0), "reading_count"))
        .groupBy(*HOURLY_KEYS)
        .agg(F.sum("raw").alias("raw_count"), F.sum("rolled").alias("rolled_up_count"))
        .filter(
            (F.col("raw_count") != F.col("rolled_up_count"))
            & (~is_expired | (F.col("raw_count") > 0))
        )
        .withColumn("status", status)
    )
    return RollupCheck(*_get_hour_range(store.hourly), differences)


def repair_rollup(store: SensorStore) -> None:
    """Recompute the hours that :func:`check_rollup` reports as missing or stale. Use when the late rows are unknown."""
    mismatched_df = check_rollup(store).differences.filter(F.col("status") != "frozen")
    backfill_hourly(store, mismatched_df.select(F.col("hour").alias("time")))


def hourly_last_week(hourly: Table, as_of: datetime | None = None) -> DataFrame:
    """Return the rollup rows for hours starting after ``as_of`` minus seven days, newest first."""
    return _scan_hours_after(hourly, as_utc(as_of) - WEEK).orderBy(
        descending_order(*HOURLY_KEYS)
    )


def hourly_last_day(hourly: Table, as_of: datetime | None = None) -> DataFrame:
    """Return rounded rollup rows for hours starting after ``as_of`` minus 24 hours, newest first."""
    return (
        _scan_hours_after(hourly, as_utc(as_of) - DAY)
        .select(
            *HOURLY_KEYS,
            round_half_up(F.col("avg_temperature"), 2).alias("avg_temp"),
            F.round("min_temperature", 2).alias("min_temp"),
            F.round("max_temperature", 2).alias("max_temp"),
            round_half_up(F.col("avg_humidity"), 1).alias("avg_humidity"),
            "reading_count",
        )
        .orderBy(descending_order(*HOURLY_KEYS))
    )


def _recompute_buckets(
    store: SensorStore, existing_df: DataFrame, predicate: Column, readings: DataFrame
) -> DataFrame:
    """Replace the existing buckets matching ``predicate`` with the rollup of ``readings``, keeping frozen ones."""
    recomputed_df = hourly_rollup(readings)
    if store.retained_from() > as_utc(datetime.min):
        frozen_df = existing_df.filter(predicate & _is_expired(store))
        recomputed_df = frozen_df.unionByName(
            null_safe_join(recomputed_df, frozen_df, HOURLY_KEYS, "left_anti")
        )
    return existing_df.filter(~predicate).unionByName(recomputed_df)


def _is_expired(store: SensorStore) -> Column:
    return in_time_range("hour", None, store.retained_from())


def _run_with_retries(operation: Callable[[], None]) -> None:
    for _ in range(_MAX_RETRIES):
        with suppress(ConcurrentModificationError):
            return operation()
    return operation()


def _scan_hours_after(hourly: Table, cutoff: datetime) -> DataFrame:
    return hourly.scan(start=floor_timestamp(cutoff, HOUR) + HOUR)


def _get_hour_range(hourly: Table) -> tuple[datetime | None, datetime | None]:
    days = sorted({entry.day for entry in hourly.folders()})
    boundary_df = hourly.read(hourly.folders(lambda day: day in (days[0], days[-1])))
    first, last = boundary_df.agg(
        F.unix_micros(F.min("hour")), F.unix_micros(F.max("hour"))
    ).first()
    return from_micros(first), from_micros(last)
