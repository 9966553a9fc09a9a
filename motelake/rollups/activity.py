"""Approximate distinct device and frame counts for any period, based on daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from motelake.functions.clock import utc_date
from motelake.functions.nulls import all_not_null
from motelake.schema import BIGINT, make_schema
from motelake.store import Mark, SensorStore, Table

ACTIVITY_TABLE = "daily_activity"
ACTIVITY_SCHEMA = make_schema(
    day=DateType(), readings=BIGINT, devices=BinaryType(), frames=BinaryType()
)

# 2 ** 14 registers: at most 16 kB per sketch, for a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def activity_table(store: SensorStore) -> Table:
    """Return the table of daily sketches."""
    return store.side_table(ACTIVITY_TABLE, ACTIVITY_SCHEMA)


def merge_activity(table: Table, readings: DataFrame, mark: Mark | None = None) -> None:
    """Merge ``readings`` into the stored sketches, keeping one row per day."""
    sketches = readings.groupBy(utc_date().alias("day")).agg(
        F.count("*").alias("readings"),
        _hll_sketch_agg("device_name").alias("devices"),
        _hll_sketch_agg("dev_eui", "frame_counter", "time").alias("frames"),
    )
    partitions = table.folders()
    table.replace(
        partitions,
        _merge_sketches(table.read(partitions).unionByName(sketches), "day"),
        mark,
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """Return exact reading counts and approximate distinct devices and frames by ``day``, ``week`` and ``all``."""
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("start"))
            for grain, start in starts.items()
        )
    )
    first_day = sketches.agg(F.min("day")).scalar()
    return _merge_sketches(
        sketches.select("*", F.inline(periods)), "grain", "start"
    ).select(
        "grain",
        F.coalesce("start", first_day).alias("period_start"),
        "readings",
        F.hll_sketch_estimate("devices").alias("active_devices"),
        F.hll_sketch_estimate("frames").alias("distinct_frames"),
    )


def _hll_sketch_agg(*columns: str) -> Column:
    """Sketch the rows where no column is null. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(all_not_null(*columns), F.xxhash64(*columns)), _HLL_LG_CONFIG_K
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.hll_union_agg("devices").alias("devices"),
        F.hll_union_agg("frames").alias("frames"),
    )
