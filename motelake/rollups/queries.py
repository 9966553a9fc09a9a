"""Rollup jobs that run on a dataset directory. Each uses a scratch store and leaves the input unmodified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motelake.maintenance.retention import drop_expired_days
from motelake.rollups import activity, hourly, latest, placements
from motelake.session import run_concurrently
from motelake.sources.dataset import (
    ONE_YEAR_LATER,
    REPORT_TIME,
    MAINTENANCE_TIME,
    incoming_readings,
    sensor_data,
)
from motelake.store import Mark, SensorStore, Table, scratch_store


def build_store_with_rollup(spark: SparkSession, data_dir: str) -> SensorStore:
    """Build a scratch store containing the dataset's readings and their complete hourly rollup."""
    store = scratch_store(spark)
    readings = sensor_data(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store.append(readings),
        lambda: hourly.rebuild_hourly(store, readings),
    )
    return store


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hourly rollup of all readings."""
    return _build_hourly_table(spark, data_dir).read()


def hourly_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last seven days of the stored rollup."""
    return hourly.hourly_last_week(_build_hourly_table(spark, data_dir), REPORT_TIME)


def hourly_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 24 hours of the stored rollup, rounded for reporting."""
    return hourly.hourly_last_day(_build_hourly_table(spark, data_dir), REPORT_TIME)


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings received by ``MAINTENANCE_TIME``, run one scheduled refresh and return the rollup."""
    store = build_store_with_rollup(spark, data_dir)
    store.append(
        incoming_readings(spark, data_dir).filter(
            F.col("arrived_at") <= MAINTENANCE_TIME
        )
    )
    hourly.refresh_hourly(store, MAINTENANCE_TIME)
    return store.hourly.read()


def backfill_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all incoming readings, however late, backfill their hours and return the rollup."""
    store = build_store_with_rollup(spark, data_dir)
    hourly.append_and_backfill(
        store, incoming_readings(spark, data_dir), Mark("incoming_readings")
    )
    return store.hourly.read()


def backfill_after_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill incoming readings after retention has dropped nearly all days, and return each bucket's status."""
    store = build_store_with_rollup(spark, data_dir)
    drop_expired_days(store, ONE_YEAR_LATER)
    return hourly.append_and_backfill(
        store, incoming_readings(spark, data_dir), Mark("incoming_readings")
    )


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming readings into the latest-readings table and return it with each device's merge action."""
    table = latest.latest_table(scratch_store(spark))
    latest.upsert_latest(table, sensor_data(spark, data_dir))
    before = table.read()
    latest.upsert_latest(table, incoming_readings(spark, data_dir))
    return latest.with_merge_actions(before, table.read())


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and frames per day, per week and overall from stored daily sketches."""
    table = activity.activity_table(scratch_store(spark))
    activity.merge_activity(table, sensor_data(spark, data_dir))
    return activity.activity_by_period(table.read())


def placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming readings into the device placement history and return it."""
    store = scratch_store(spark)
    readings = sensor_data(spark, data_dir)
    incoming_df = incoming_readings(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store.append(readings),
        lambda: store.append(incoming_df),
        lambda: placements.rebuild_history(store, readings),
    )
    placements.merge_into_history(store, incoming_df)
    return placements.history_table(store).read()


def _build_hourly_table(spark: SparkSession, data_dir: str) -> Table:
    store = scratch_store(spark)
    hourly.rebuild_hourly(store, sensor_data(spark, data_dir))
    return store.hourly
