"""Maintenance jobs that run on a scratch store loaded from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motelake.maintenance import backup, compaction, retention, storage
from motelake.rollups.queries import build_store_with_rollup
from motelake.session import create_scratch_dir
from motelake.sources.dataset import REPORT_TIME, incoming_readings, sensor_data
from motelake.store import DAY_COLUMN, SensorStore, scratch_store


def create_sensor_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads, each creating the store if it does not exist, and summarise the daily partitions."""
    root = create_scratch_dir(spark, "store")
    for readings in (sensor_data(spark, data_dir), incoming_readings(spark, data_dir)):
        SensorStore.create(spark, root).append(readings)
    return storage.chunk_contents(SensorStore(spark, root))


def compact_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily partitions older than seven days, then summarise every partition."""
    store = _build_compacted_store(spark, data_dir)
    partition_stats = storage.chunk_contents(store).join(
        storage.chunk_files(store), DAY_COLUMN
    )
    return partition_stats.select(
        DAY_COLUMN,
        "compacted",
        "readings",
        "devices",
        "first_time",
        "last_time",
        "files",
    )


def chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and compression state of each daily partition after compaction."""
    return storage.chunk_report(_build_compacted_store(spark, data_dir))


def compression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the space saved by compaction in each partition."""
    return storage.compression_report(_build_compacted_store(spark, data_dir))


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the daily partitions older than a year, and report each partition's row count before and after."""
    return retention.apply_retention(
        scratch_store(spark, sensor_data(spark, data_dir)), REPORT_TIME
    )


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, day count and size in bytes of the readings table and its rollup."""
    return storage.storage_report(build_store_with_rollup(spark, data_dir))


def table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time column, partition count, file count and size of the readings table and its rollup."""
    return storage.table_report(build_store_with_rollup(spark, data_dir))


def backup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a full backup of the readings table and its rollup, and return the manifest summary."""
    return backup.backup_store(
        build_store_with_rollup(spark, data_dir), create_scratch_dir(spark, "backups")
    ).summary()


def _build_compacted_store(spark: SparkSession, data_dir: str) -> SensorStore:
    store = scratch_store(spark, sensor_data(spark, data_dir))
    compaction.compact_old_days(store, REPORT_TIME)
    return store
