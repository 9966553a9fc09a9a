"""One maintenance cycle. Run it hourly from the scheduler of your choice."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import as_utc, timestamp_literal, utc_date
from motelake.ingest.arrivals import backfill_arrivals, load_arrivals
from motelake.maintenance.backup import backup_store, list_backups
from motelake.maintenance.compaction import (
    COMPACT_AFTER,
    compact_old_days,
    merge_small_files,
)
from motelake.maintenance.retention import DEFAULT_RETENTION, drop_expired_days
from motelake.maintenance.storage import is_compacted
from motelake.rollups.hourly import refresh_hourly
from motelake.store import DAY_COLUMN, SensorStore

BACKUP_INTERVAL = timedelta(days=1)


def run_maintenance(
    store: SensorStore,
    as_of: datetime | None = None,
    *,
    arrivals: DataFrame | None = None,
    backfill: bool = False,
    backup_root: str | None = None,
    backup_every: timedelta = BACKUP_INTERVAL,
    keep: timedelta | None = DEFAULT_RETENTION,
    compact_after: timedelta = COMPACT_AFTER,
) -> DataFrame:
    """Append arrivals, refresh the rollup, drop expired days, compact old days and small files, and back up.

    With ``backfill``, late-arriving data outside the refresh window is also rolled up. A backup is taken only
    if the previous one is at least ``backup_every`` old.

    A step whose input is ``None`` is skipped. Every step is idempotent, so an interrupted cycle can be completed
    by rerunning it with the same ``as_of``. Returns one row per day with its ``state`` (``dropped``,
    ``compacted`` or ``fresh``), its ``readings`` count, and the ``rolled_up_readings`` count from the rollup.
    """
    as_of = as_utc(as_of)
    if arrivals is not None:
        load_arrivals(store, arrivals.filter(F.col("arrived_at") <= as_of))
    days_before_retention = store.readings.file_sizes().select(DAY_COLUMN)
    refresh_hourly(store, as_of)
    if backfill:
        backfill_arrivals(store)
    if keep is not None:
        drop_expired_days(store, as_of, keep)
    compact_old_days(store, as_of, compact_after)
    for table in store.tables().values():
        merge_small_files(table)
    if backup_root is not None and not list_backups(
        store.spark, backup_root, after=as_of - backup_every
    ):
        backup_store(store, backup_root, as_of)
    return _summarise_day_states(store, days_before_retention)


def _summarise_day_states(
    store: SensorStore, days_before_retention: DataFrame
) -> DataFrame:
    state = (
        F.when(
            F.col(DAY_COLUMN) < utc_date(timestamp_literal(store.retained_from())),
            "dropped",
        )
        .when(is_compacted(store), "compacted")
        .otherwise("fresh")
    )
    counts = (
        days_before_retention.select(
            DAY_COLUMN, F.lit(0).alias("stored"), F.lit(0).alias("rolled_up")
        )
        .union(
            store.readings.read(with_day=True).select(DAY_COLUMN, F.lit(1), F.lit(0))
        )
        .union(
            store.hourly.read(with_day=True).select(
                DAY_COLUMN, F.lit(0), "reading_count"
            )
        )
    )
    return counts.groupBy(DAY_COLUMN).agg(
        state.alias("state"),
        F.sum("stored").alias("readings"),
        F.sum("rolled_up").alias("rolled_up_readings"),
    )
