"""Drop expired daily partitions from the readings table. Their hourly rollup is retained."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import as_utc, is_date_in
from motelake.store import DAY_COLUMN, Mark, SensorStore
from motelake.store.sensor_store import RETENTION_SOURCE

DEFAULT_RETENTION = timedelta(days=365)


def drop_expired_days(
    store: SensorStore,
    as_of: datetime | None = None,
    keep: timedelta = DEFAULT_RETENTION,
) -> list[date]:
    """Drop the days that ended at least ``keep`` before ``as_of``, and return them.

    The day containing the cutoff is retained in full. This is metadata-only: no data is read or rewritten.
    """
    if keep < timedelta(0):
        raise ValueError("The time to keep readings for must not be negative.")
    cutoff = (as_utc(as_of) - keep).date()
    manifest = store.readings.listing()
    expired = [folder for folder in manifest.folders if folder.day < cutoff]
    days = sorted({folder.day for folder in expired})
    if days:
        watermark = Mark(RETENTION_SOURCE, days[-1].toordinal() + 1)
        store.readings.publish(
            [], expired, None if manifest.has(watermark) else watermark
        )
    return days


def apply_retention(
    store: SensorStore,
    as_of: datetime | None = None,
    keep: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Drop the expired days, and report for each day whether it was ``dropped`` and its row count before and after."""
    before_df = store.readings.read(with_day=True).select(
        DAY_COLUMN, F.lit(False).alias("afterwards")
    )
    dropped_days = drop_expired_days(store, as_of, keep)
    after_df = store.readings.read(with_day=True).select(
        DAY_COLUMN, F.lit(True).alias("afterwards")
    )
    return (
        before_df.union(after_df)
        .groupBy(DAY_COLUMN)
        .agg(
            is_date_in(DAY_COLUMN, dropped_days).alias("dropped"),
            F.count_if(~F.col("afterwards")).alias("rows_before"),
            F.count_if("afterwards").alias("rows_after"),
        )
    )
