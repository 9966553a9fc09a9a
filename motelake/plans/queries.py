"""Queries that run the workflows on a dataset directory. Stores and exports are written to scratch directories."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motelake.functions.clock import DAY, WEEK
from motelake.plans import dashboard, exports, reports, upkeep, views
from motelake.rollups.queries import build_store_with_rollup
from motelake.session import create_scratch_dir
from motelake.sources.dataset import (
    REPORT_TIME,
    MAINTENANCE_TIME,
    incoming_readings,
    sensor_data,
    write_uplink_log_files,
)
from motelake.store import scratch_store
from motelake.store.sensor_store import HOURLY_TABLE, READINGS_TABLE

EXPORT_START = datetime(2021, 6, 1, tzinfo=UTC)

# Lookup filters for the test bench data, one per key type.
BENCH_LOOKUPS = {
    "device": {
        "device_name": "bench-rig-01",
        "start": datetime(2025, 2, 27, tzinfo=UTC),
        "end": datetime(2025, 3, 2, 6, 30, tzinfo=UTC),
    },
    "unit": {"dev_eui": "02e0000000000001", "end": datetime(2024, 3, 18, tzinfo=UTC)},
    "place": {
        "dev_place": "test hall",
        "start": datetime(2025, 3, 2, 10, 10, tzinfo=UTC),
    },
    "gateway": {
        "gateway_id": "02a0000000000001",
        "start": datetime(2025, 2, 1, tzinfo=UTC),
        "end": datetime(2025, 3, 3, tzinfo=UTC),
    },
}

DEVICE_FOOTPRINT_SQL = """
SELECT raw.device_name, readings, weeks, hourly_rows, daily_rows, latest.time AS latest_time
FROM (SELECT device_name, count(*) AS readings FROM sensor_data GROUP BY device_name) raw
JOIN (
    SELECT device_name, count(*) AS hourly_rows, count(DISTINCT time_bucket('1 week', hour)) AS weeks
    FROM sensor_data_hourly GROUP BY device_name
) hourly ON hourly.device_name <=> raw.device_name
JOIN (SELECT device_name, count(*) AS daily_rows FROM daily_summary GROUP BY device_name) daily
    ON daily.device_name <=> raw.device_name
JOIN latest_sensor_readings latest ON latest.device_name <=> raw.device_name
"""

WEEK_AND_DAY_SQL = f"""
SELECT week.*, coalesce(day_readings, 0) AS day_readings, coalesce(day_quarters, 0) AS day_quarters, day_avg_temp
FROM (
    SELECT device_name, sum(reading_count) AS week_readings,
           min(min_temperature) AS week_min_temp, max(max_temperature) AS week_max_temp
    FROM sensor_data_hourly WHERE hour > TIMESTAMP '{REPORT_TIME - WEEK}' GROUP BY device_name
) week
LEFT JOIN (
    SELECT device_name, count(*) AS day_readings, avg(temperature) AS day_avg_temp,
           count(DISTINCT time_bucket(INTERVAL '15 minutes', time)) AS day_quarters
    FROM sensor_data WHERE time > TIMESTAMP '{REPORT_TIME - DAY}' GROUP BY device_name
) day ON day.device_name <=> week.device_name
"""

# A join and an ORDER BY would each shuffle all readings. Range partitioning by hour co-locates each reading with its
# rollup row in a single shuffle, and sorting within partitions then gives a global order.
READINGS_WITH_HOURLY_SQL = """
WITH both_tables AS (
    SELECT date_trunc('hour', time) AS hour, device_name, dev_place, NULL AS reading_count, NULL AS avg_temperature,
           time, frequency, adr, vdd, temperature, raw_object
    FROM sensor_data
    UNION ALL
    SELECT hour, device_name, dev_place, reading_count, avg_temperature, NULL, NULL, NULL, NULL, NULL, NULL
    FROM sensor_data_hourly
),
in_buckets AS (
    SELECT *, max(reading_count) OVER bucket AS hour_readings, max(avg_temperature) OVER bucket AS hour_avg_temperature
    FROM (SELECT /*+ REPARTITION_BY_RANGE(hour) */ * FROM both_tables)
    WINDOW bucket AS (PARTITION BY hour, device_name, dev_place)
)
SELECT time, to_date(time) AS day, device_name, dev_place, frequency, adr, vdd, temperature, raw_object,
       hour_readings, hour_avg_temperature
FROM in_buckets
WHERE reading_count IS NULL
SORT BY time
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``daily_summary`` view: counts, climate and battery metrics per day, device and place."""
    return views.register_daily_summary(sensor_data(spark, data_dir))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query per-device counts and the latest reading time from the readings, the rollup and both views in SQL."""
    return views.run_sql(build_store_with_rollup(spark, data_dir), DEVICE_FOOTPRINT_SQL)


def sql_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each device's last week from the rollup and last day from the readings, with partition pruning."""
    ranges = {
        HOURLY_TABLE: (REPORT_TIME - WEEK, None),
        READINGS_TABLE: (REPORT_TIME - DAY, None),
    }
    return views.run_sql(
        build_store_with_rollup(spark, data_dir), WEEK_AND_DAY_SQL, ranges
    )


def export_sql_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its hourly rollup in SQL, export the result to CSV and read it back."""
    path = f"{create_scratch_dir(spark, 'export')}/selection"
    return exports.export_sql_csv(
        build_store_with_rollup(spark, data_dir), READINGS_WITH_HOURLY_SQL, path
    )


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``stats`` report on a store loaded with the readings."""
    return reports.run_report(
        scratch_store(spark, sensor_data(spark, data_dir)), "stats"
    )


def lookup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that match each test bench lookup."""
    store = scratch_store(spark, sensor_data(spark, data_dir))
    columns = [
        "time",
        "device_name",
        "dev_eui",
        "dev_place",
        "gateway_id",
        "temperature",
        "humidity",
        "vdd",
        "rssi",
    ]
    results = (
        store.lookup(**filters).select(F.lit(name).alias("lookup"), *columns)
        for name, filters in BENCH_LOOKUPS.items()
    )
    return reduce(DataFrame.union, results)


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the climate readings since June 2021 to CSV and read them back."""
    path = f"{create_scratch_dir(spark, 'export')}/readings"
    return exports.export_readings_csv(sensor_data(spark, data_dir), path, EXPORT_START)


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily means per place to CSV and read them back."""
    return exports.export_daily_csv(
        sensor_data(spark, data_dir), f"{create_scratch_dir(spark, 'export')}/daily"
    )


def gateway_map_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gateway map and return its sites."""
    return exports.export_gateway_map(
        sensor_data(spark, data_dir), f"{create_scratch_dir(spark, 'export')}/map"
    )


def log_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the log files into a store of existing readings and return each device's current state."""
    return dashboard.log_to_dashboard(
        write_uplink_log_files(spark, data_dir),
        build_store_with_rollup(spark, data_dir),
    )


def scheduled_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one maintenance cycle and return the state of each day partition."""
    return upkeep.run_maintenance(
        build_store_with_rollup(spark, data_dir),
        MAINTENANCE_TIME,
        arrivals=incoming_readings(spark, data_dir),
        backup_root=create_scratch_dir(spark, "backups"),
    )
