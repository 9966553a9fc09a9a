"""Summaries of the readings table: row counts, devices and latest readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import utc_date
from motelake.functions.ordering import (
    ascending_order,
    descending_order,
    latest_first_order,
)
from motelake.operators.ranking import latest_per_key
from motelake.schema import LATEST_COLUMNS


def total_records(readings: DataFrame) -> DataFrame:
    """Count all readings."""
    return readings.agg(F.count("*").alias("total_records"))


def date_range(readings: DataFrame) -> DataFrame:
    """Return the earliest and latest dates and their difference in days (0 for a single day)."""
    return readings.agg(*_date_range_columns(F.min("time"), F.max("time")))


def table_overview(readings: DataFrame) -> DataFrame:
    """Compute the row count, date range and distinct device and place counts in a single scan.

    Readings are pre-aggregated by device and place because two distinct counts would expand each row into three.
    """
    device_place_stats = readings.groupBy("device_name", "dev_place").agg(
        F.count("*").alias("records"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    return device_place_stats.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"),
        *_date_range_columns(F.min("first"), F.max("last")),
        F.count_distinct("device_name").alias("unique_devices"),
        F.count_distinct("dev_place").alias("unique_locations"),
    )


def distinct_counts(readings: DataFrame) -> DataFrame:
    """Count distinct devices and places."""
    return table_overview(readings).select("unique_devices", "unique_locations")


def device_summary(readings: DataFrame) -> DataFrame:
    """Return the reading count and date range per device and place, highest count first."""
    return _summarize_activity(readings, ["device_name", "dev_place"], "records")


def device_record_counts(readings: DataFrame) -> DataFrame:
    """Count readings per device and place, highest count first."""
    return device_summary(readings).drop("first_reading", "last_reading")


def records_per_device(readings: DataFrame) -> DataFrame:
    """Like :func:`device_summary`, but also group by ``dev_eui`` so that replaced hardware gets its own row."""
    return _summarize_activity(
        readings, ["device_name", "dev_eui", "dev_place"], "record_count"
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each device. Nulls are not forward-filled from earlier readings."""
    return latest_per_key(readings.select(*LATEST_COLUMNS), ["device_name"]).orderBy(
        ascending_order("device_name")
    )


def recent_readings(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent readings across all devices."""
    projected = readings.select(
        "time",
        "device_name",
        "dev_place",
        "temperature",
        "humidity",
        F.col("vdd").alias("battery_mv"),
    )
    return projected.orderBy(latest_first_order(projected.columns)).limit(limit)


def _date_range_columns(min_time: Column, max_time: Column) -> list[Column]:
    earliest = utc_date(min_time)
    latest = utc_date(max_time)
    return [
        earliest.alias("earliest_date"),
        latest.alias("latest_date"),
        F.datediff(latest, earliest).alias("days_of_data"),
    ]


def _summarize_activity(
    readings: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    return (
        readings.groupBy(*keys)
        .agg(
            F.count("*").alias(count_col),
            utc_date(F.min("time")).alias("first_reading"),
            utc_date(F.max("time")).alias("last_reading"),
        )
        .orderBy(descending_order(count_col, *keys))
    )
