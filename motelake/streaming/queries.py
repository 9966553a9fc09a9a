"""Queries that replay a dataset directory through the streaming jobs and return the resulting tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motelake.ingest.arrivals import backfill_arrivals
from motelake.rollups.latest import latest_table
from motelake.rollups.queries import build_store_with_rollup
from motelake.sources.dataset import incoming_readings, sensor_data, uplink_log
from motelake.store import SensorStore, scratch_store
from motelake.streaming import events, loading, windows
from motelake.streaming.replay import replay
from motelake.streaming.sources import (
    read_arrival_stream,
    read_log_file_stream,
    read_log_row_stream,
)


def stream_import_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings stored by a streaming import that is stopped and resumed between batches."""
    store = scratch_store(spark, track_origin=True)
    replay(
        uplink_log(spark, data_dir),
        F.col("line_id"),
        lambda input_dir, checkpoint_dir: loading.start_import(
            read_log_row_stream(spark, input_dir), store, checkpoint_dir
        ),
        count=3,
    )
    return store.readings.read().select(
        "line_id",
        "time",
        "device_name",
        "dev_eui",
        "dev_place",
        "gateway_id",
        "rssi",
        "lora_snr",
        "frame_counter",
        "temperature",
        "humidity",
        "vdd",
    )


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rollup of the readings that arrived within three hours of their hour's start."""
    return _replay_arrivals(
        scratch_store(spark), data_dir, loading.start_arrivals
    ).hourly.read()


def live_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup of a preloaded store after streaming the arrivals and log files, then running a backfill."""
    store = _replay_arrivals(
        build_store_with_rollup(spark, data_dir), data_dir, loading.start_arrivals
    )

    def start_log_import(input_dir: str, checkpoint_dir: str) -> StreamingQuery:
        return loading.start_import(
            read_log_file_stream(spark, input_dir),
            store,
            checkpoint_dir,
            update_rollup=True,
        )

    replay(uplink_log(spark, data_dir), F.col("line_id"), start_log_import, as_log=True)
    backfill_arrivals(store)
    return store.hourly.read()


def stream_poor_signal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's share of poor-signal readings over a one-hour sliding window."""
    store = _replay_arrivals(
        scratch_store(spark), data_dir, windows.start_poor_signal_windows
    )
    return windows.signal_table(store).read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streamed reading for each device."""
    store = _replay_arrivals(
        scratch_store(spark), data_dir, loading.start_latest_readings
    )
    return latest_table(store).read()


def stream_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals more than two standard deviations from their device's historical mean temperature."""
    store = scratch_store(spark)
    events.fit_alert_baselines(store, sensor_data(spark, data_dir))
    return events.alert_table(
        _replay_arrivals(store, data_dir, events.start_temperature_alerts)
    ).read()


def stream_motion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's motion sessions."""
    store = _replay_arrivals(
        scratch_store(spark), data_dir, events.start_motion_sessions
    )
    return events.session_table(store).read()


def stream_battery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's battery status transitions between Good, Fair and Low."""
    store = _replay_arrivals(
        scratch_store(spark), data_dir, events.start_battery_changes
    )
    return events.battery_change_table(store).read()


def _replay_arrivals(
    store: SensorStore, data_dir: str, start_job: Callable
) -> SensorStore:
    replay(
        incoming_readings(store.spark, data_dir),
        F.unix_micros("arrived_at"),
        lambda input_dir, checkpoint_dir: start_job(
            read_arrival_stream(store.spark, input_dir), store, checkpoint_dir
        ),
    )
    return store
