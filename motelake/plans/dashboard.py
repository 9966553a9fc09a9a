"""End-to-end pipeline from log files to a dashboard of each device's current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import HOUR, time_bucket
from motelake.functions.ordering import ascending_order
from motelake.ingest.importer import import_log
from motelake.operators.joins import null_safe_join, sized_lookup
from motelake.schema import HOURLY_KEYS
from motelake.store import Mark, SensorStore

_LATEST_READING_COLUMNS = (
    "device_name",
    "time",
    "dev_place",
    "temperature",
    "humidity",
)


def log_to_dashboard(
    log_path: str, store: SensorStore, mark: Mark | None = None
) -> DataFrame:
    """Import the log, recompute the rollup for every hour that received rows, and return the dashboard."""
    import_log(log_path, store, update_rollup=True, mark=mark)
    return device_dashboard(store)


def device_dashboard(store: SensorStore) -> DataFrame:
    """Return each device's latest reading, its total reading count, and the rollup for that reading's hour.

    If several latest readings tie on all other output columns, the lowest voltage is reported; this lookup scans only
    their day partitions. The count reads a single column and is partially aggregated before the shuffle.
    """
    latest = store.latest_readings()
    latest_keys = sized_lookup(
        latest.select(
            F.struct(*_LATEST_READING_COLUMNS).alias("newest"),
            "time",
            time_bucket(HOUR).alias("hour"),
        )
    )
    voltages = (
        store.readings.read(store.readings.folders_touched_by(latest_keys))
        .select(F.struct(*_LATEST_READING_COLUMNS).alias("newest"), "vdd")
        .join(latest_keys, "newest")
        .groupBy("newest", "hour")
        .agg(F.min("vdd").alias("vdd"))
    )
    reading_counts = (
        store.readings.read().groupBy("device_name").agg(F.count("*").alias("records"))
    )
    devices = null_safe_join(
        reading_counts, voltages.select("newest.*", "hour", "vdd"), ["device_name"]
    )
    hourly = store.hourly.read(store.hourly.folders_touched_by(latest_keys))
    return (
        null_safe_join(devices, hourly, HOURLY_KEYS, "left")
        .select(
            *_LATEST_READING_COLUMNS,
            "vdd",
            "records",
            F.col("reading_count").alias("hour_readings"),
            F.col("avg_temperature").alias("hour_avg_temperature"),
        )
        .orderBy(ascending_order("device_name"))
    )
