"""Parquet storage for readings, their rollup and auxiliary tables, partitioned by day."""

from motelake.store.listings import Mark
from motelake.store.sensor_store import SensorStore, scratch_store
from motelake.store.table import DAY_COLUMN, Table, distinct_days

__all__ = [
    "DAY_COLUMN",
    "Mark",
    "SensorStore",
    "Table",
    "distinct_days",
    "scratch_store",
]
