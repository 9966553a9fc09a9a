"""Recover a live store by restoring a backup and replaying later arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.ingest.arrivals import backfill_arrivals, load_arrivals
from motelake.maintenance.backup import restore_store
from motelake.maintenance.storage import is_compacted
from motelake.store import DAY_COLUMN, SensorStore


def restore_and_catch_up(
    backup_path: str, store_root: str, arrivals: DataFrame, confirm: bool = False
) -> DataFrame:
    """Restore a backup, load only the ``arrivals`` missing from it, and backfill the rollup.

    An interrupted recovery is safe to rerun. Returns one row per day with ``restored_readings``, the
    ``restored_compacted`` flag, the ``reloaded`` row count, and the final ``readings`` and ``rolled_up_readings``.
    """
    restore_store(arrivals.sparkSession, backup_path, store_root, confirm)
    store = SensorStore(arrivals.sparkSession, store_root)
    restored_folders = store.readings.folders()
    was_compacted = is_compacted(store)
    load_arrivals(store, arrivals)
    backfill_arrivals(store)

    reloaded_folders = set(store.readings.folders()).difference(restored_folders)
    counts = (
        store.readings.read(restored_folders, with_day=True)
        .selectExpr(DAY_COLUMN, "1 AS restored", "0 AS reloaded", "0 AS rolled_up")
        .union(
            store.readings.read(reloaded_folders, with_day=True).selectExpr(
                DAY_COLUMN, "0", "1", "0"
            )
        )
        .union(
            store.hourly.read(with_day=True).selectExpr(
                DAY_COLUMN, "0", "0", "reading_count"
            )
        )
    )
    return counts.groupBy(DAY_COLUMN).agg(
        F.sum("restored").alias("restored_readings"),
        was_compacted.alias("restored_compacted"),
        F.sum("reloaded").alias("reloaded"),
        F.expr("sum(restored + reloaded) AS readings"),
        F.sum("rolled_up").alias("rolled_up_readings"),
    )
