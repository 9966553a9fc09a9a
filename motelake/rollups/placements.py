"""Device placement history (SCD Type 2), updated incrementally as late readings arrive.

A late reading can split a placement interval at any point, and the interval alone does not identify the adjacent
readings. The history is therefore derived from an intermediate table of daily runs (consecutive readings at one
place). Each batch recomputes the runs only for its own days, and merges runs into intervals only for its own devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import DAY, HOUR, has_event_time, in_time_range, utc_date
from motelake.functions.nulls import all_not_null
from motelake.operators.joins import sized_lookup
from motelake.operators.sequences import compute_runs_per_slice, merge_runs
from motelake.schema import STRING, TIMESTAMP, concat_schemas, make_schema
from motelake.store import SensorStore, Table, distinct_days

HISTORY_TABLE = "placement_history"
HISTORY_SCHEMA = make_schema(
    device_name=STRING,
    dev_place=STRING,
    valid_from=TIMESTAMP,
    last_seen=TIMESTAMP,
    valid_to=TIMESTAMP,
)
RUNS_TABLE = "placement_runs"
RUNS_SCHEMA = concat_schemas(HISTORY_SCHEMA, make_schema(previous_value=STRING))


def placement_history(readings: DataFrame) -> DataFrame:
    """Return one row per interval that a device spent at a place. ``valid_to`` is null for the current interval.

    A gap in readings does not end an interval. If readings with the same timestamp conflict, the minimum
    ``dev_place`` is used.
    """
    return _runs_to_history(_compute_daily_runs(readings))


def history_table(store: SensorStore) -> Table:
    """Return the table that stores :func:`placement_history`."""
    return store.side_table(HISTORY_TABLE, HISTORY_SCHEMA)


def rebuild_history(store: SensorStore, readings: DataFrame | None = None) -> None:
    """Rebuild the history from ``readings``, which defaults to the stored readings."""
    runs = _runs_table(store)
    runs.overwrite(
        _compute_daily_runs(store.readings.read() if readings is None else readings)
    )
    history_table(store).overwrite(_runs_to_history(runs.read()))


def merge_into_history(store: SensorStore, batch_df: DataFrame) -> DataFrame:
    """Merge ``batch_df``, which must already be in the readings table, into the stored history.

    For a day dropped by retention, a device's runs are created if it has none. Existing runs are frozen because
    recomputing them would use incomplete data. Returns the batch rows that were skipped for that reason.
    """
    valid_df = _filter_valid_placements(batch_df)
    days = distinct_days(valid_df, "time")
    runs = _runs_table(store)
    stale_partitions = runs.folders(lambda day: day in days)
    frozen_runs = runs.read(stale_partitions).filter(
        in_time_range("valid_from", None, store.retained_from())
    )
    frozen_days = frozen_runs.select(
        F.col("device_name").alias("device"), utc_date("valid_from").alias("day")
    ).distinct()
    is_frozen = (F.col("device_name") == F.col("device")) & (utc_date() == F.col("day"))
    readings = store.readings.read(store.readings.folders(lambda day: day in days))
    new_runs = (
        _compute_daily_runs(readings)
        .withColumn("time", F.col("valid_from"))
        .join(frozen_days, is_frozen, "left_anti")
    )
    runs.replace(stale_partitions, frozen_runs.unionByName(new_runs.drop("time")))

    devices = sized_lookup(valid_df.select("device_name").distinct())
    history = history_table(store)
    partitions = history.folders()
    unaffected_df = history.read(partitions).join(devices, "device_name", "left_anti")
    history.replace(
        partitions,
        unaffected_df.unionByName(
            _runs_to_history(runs.read().join(devices, "device_name", "left_semi"))
        ),
    )
    return valid_df.join(frozen_days, is_frozen, "left_semi")


def _runs_table(store: SensorStore) -> Table:
    return store.side_table(RUNS_TABLE, RUNS_SCHEMA, "valid_from")


def _filter_valid_placements(readings: DataFrame) -> DataFrame:
    return readings.filter(all_not_null("device_name", "dev_place") & has_event_time())


def _compute_daily_runs(readings: DataFrame) -> DataFrame:
    deduped_df = (
        _filter_valid_placements(readings)
        .groupBy("device_name", "time")
        .agg(F.min("dev_place").alias("dev_place"))
    )
    hourly_runs = compute_runs_per_slice(deduped_df, ["device_name"], "dev_place", HOUR)
    return merge_runs(hourly_runs, ["device_name"], "dev_place", within=DAY)


def _runs_to_history(runs: DataFrame) -> DataFrame:
    return merge_runs(runs, ["device_name"], "dev_place").select(*HISTORY_SCHEMA.names)
