"""Readers for a dataset directory: a snapshot of one sensor network, stored as named Parquet tables.

Each package's ``queries`` module runs that package's jobs on such a directory.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motelake import schema
from motelake.operators.layout import spread
from motelake.session import configure_session, create_scratch_dir
from motelake.sources.logs import write_log

# A snapshot is static, so jobs that depend on the current time use these fixed as-of timestamps.
REPORT_TIME = datetime(2025, 3, 3, 10, 10, tzinfo=UTC)
FORECAST_TIME = datetime(2025, 3, 3, 11, 0, tzinfo=UTC)
MAINTENANCE_TIME = datetime(2025, 3, 3, 12, 0, tzinfo=UTC)
ONE_YEAR_LATER = datetime(2026, 3, 2, 10, 10, tzinfo=UTC)


def sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have already been ingested."""
    return _read_table(spark, data_dir, "sensor_data", schema.READING_SCHEMA)


def incoming_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that arrived after the initial load, with their arrival ID and timestamp."""
    return _read_table(spark, data_dir, "incoming_readings", schema.ARRIVAL_SCHEMA)


def uplink_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines not yet ingested, partitioned for parallel parsing on all cores."""
    return spread(_read_table(spark, data_dir, "uplink_log", schema.LOG_LINE_SCHEMA))


def write_uplink_log_files(spark: SparkSession, data_dir: str) -> str:
    """Write the log lines as text files in the collectors' format and return their scratch directory."""
    path = f"{create_scratch_dir(spark, 'log')}/lines"
    write_log(uplink_log(spark, data_dir), path)
    return path


def radio_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat records from radio link trials."""
    return _read_table(spark, data_dir, "radio_records", schema.RADIO_RECORD_SCHEMA)


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations from an external weather service."""
    return _read_table(spark, data_dir, "weather_obs", schema.WEATHER_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, table_schema: StructType
) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(table_schema)
        .parquet(f"{data_dir}/{name}.parquet")
    )
