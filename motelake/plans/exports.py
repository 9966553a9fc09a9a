"""File exports for use outside Spark. Each export writes to a new directory and never overwrites an existing one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.analytics.gateways import gateway_centre, gateway_records, gateway_sites
from motelake.functions.clock import DAY, timestamp_literal, time_bucket
from motelake.plans.views import TimeRanges, run_sql
from motelake.session import checkpoint
from motelake.sources.csv_files import read_csv, write_csv
from motelake.store import SensorStore


def export_readings_csv(
    readings: DataFrame, path: str, since: datetime | None = None
) -> DataFrame:
    """Export climate readings to CSV, optionally only those strictly after ``since``, and read them back."""
    if since is not None:
        readings = readings.filter(F.col("time") > timestamp_literal(since))
    return _write_and_read_csv(
        readings.select("time", "device_name", "dev_place", "temperature", "humidity"),
        path,
    )


def export_sql_csv(
    store: SensorStore, statement: str, path: str, ranges: TimeRanges | None = None
) -> DataFrame:
    """Export the full result of a ``SELECT`` statement to CSV and read it back.

    Reading the files in filename order preserves the statement's row order. Nested values are serialised as JSON.
    """
    result = run_sql(store, statement, ranges)
    renamed = result.toDF(*(f"column{index}" for index in range(len(result.columns))))
    serialised = renamed.select(
        *(_to_csv_compatible(F.col(name), dtype) for name, dtype in renamed.dtypes)
    )
    return _write_and_read_csv(serialised.toDF(*result.columns), path)


def export_daily_csv(readings: DataFrame, path: str) -> DataFrame:
    """Export unrounded daily means per place to CSV and read them back.

    Reading the files in filename order yields the days in ascending order.
    """
    daily = readings.groupBy(time_bucket(DAY).alias("day"), "dev_place").agg(
        F.avg("temperature").alias("avg_temp"), F.avg("humidity").alias("avg_humidity")
    )
    return _write_and_read_csv(daily.orderBy("day", "dev_place"), path)


def export_gateway_map(readings: DataFrame, path: str) -> DataFrame:
    """Export the data for a gateway map and return the gateway sites.

    ``<path>/sites`` contains one GeoJSON point feature per line, and ``<path>/centre`` contains the map centre.
    """
    records = checkpoint(gateway_records(readings))
    sites = gateway_sites(records)
    features = sites.select(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array("longitude", "latitude").alias("coordinates"),
        ).alias("geometry"),
        F.struct("location_key", "gateway_ids", "gateway_count").alias("properties"),
    )
    features.write.json(f"{path}/sites")
    gateway_centre(records).write.json(f"{path}/centre", ignoreNullFields=False)
    return sites


def _to_csv_compatible(column: Column, dtype: str) -> Column:
    """Convert a column to a type that CSV supports."""
    if dtype.startswith(("array", "map", "struct", "variant")):
        return F.to_json(column)
    if dtype == "binary":
        return F.hex(column)
    return column.cast("string") if dtype in ("void", "interval") else column


def _write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
