"""What each rollup query returns, stated plainly in DuckDB SQL. The tests compare the two."""

from motelake.analytics.sql import (
    AVG_HUMIDITY,
    AVG_TEMP,
    EPOCH,
    LATEST_COLUMNS,
    LATEST_READINGS,
    QUALIFY_LATEST_PER_DEVICE,
    REPORT_TIME,
    TEMP_RANGE,
)

MAINTENANCE_TIME = "TIMESTAMPTZ '2025-03-03 12:00:00+00'"
REFRESH_WINDOW_PREDICATE = f"time >= {MAINTENANCE_TIME} - INTERVAL 3 HOUR AND time < {MAINTENANCE_TIME} - INTERVAL 1 HOUR"

# Stored readings, whose arrived_at is null, and all later arrivals.
ALL_READINGS = (
    "(SELECT * FROM sensor_data UNION ALL BY NAME SELECT * FROM incoming_readings)"
)

SELECT_HOURLY = """
SELECT date_trunc('hour', time) AS hour, device_name, dev_place,
       mean(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       mean(humidity) AS avg_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       mean(vdd) AS avg_battery, count(*) AS reading_count
"""

HOURLY_ROLLUP = f"{SELECT_HOURLY} FROM sensor_data GROUP BY ALL"

HOURLY_LAST_WEEK = (
    f"SELECT * FROM ({HOURLY_ROLLUP}) WHERE hour > {REPORT_TIME} - INTERVAL 7 DAY"
)

HOURLY_LAST_DAY = f"""
SELECT date_trunc('hour', time) AS hour, device_name, dev_place, {AVG_TEMP}, {TEMP_RANGE}, {AVG_HUMIDITY},
       count(*) AS reading_count
FROM sensor_data WHERE date_trunc('hour', time) > {REPORT_TIME} - INTERVAL 24 HOUR GROUP BY ALL
"""

REFRESH_HOURLY_ROLLUP = f"""
{SELECT_HOURLY} FROM {ALL_READINGS}
WHERE arrived_at IS NULL OR (arrived_at <= {MAINTENANCE_TIME} AND {REFRESH_WINDOW_PREDICATE}) GROUP BY ALL
"""

BACKFILL_HOURLY_ROLLUP = f"{SELECT_HOURLY} FROM {ALL_READINGS} GROUP BY ALL"

BACKFILL_AFTER_RETENTION = f"""
WITH judged AS (
    SELECT *, count(arrived_at) OVER bucket AS late_readings,
           CASE WHEN late_readings = 0 THEN 'unchanged' WHEN late_readings = count(*) OVER bucket THEN 'created'
                WHEN time::DATE <= DATE '2025-03-01' THEN 'frozen' ELSE 'updated' END AS status
    FROM {ALL_READINGS} WINDOW bucket AS (PARTITION BY date_trunc('hour', time), device_name, dev_place)
)
{SELECT_HOURLY}, late_readings, status FROM judged WHERE status <> 'frozen' OR arrived_at IS NULL GROUP BY ALL
"""

UPSERT_LATEST_READINGS = f"""
WITH earlier AS ({LATEST_READINGS}),
merged AS (SELECT {LATEST_COLUMNS} FROM {ALL_READINGS} {QUALIFY_LATEST_PER_DEVICE})
SELECT merged.*, CASE WHEN earlier.time IS NULL THEN 'inserted'
                      WHEN merged IS NOT DISTINCT FROM earlier THEN 'kept' ELSE 'updated' END AS action
FROM merged LEFT JOIN earlier ON merged.device_name IS NOT DISTINCT FROM earlier.device_name
"""

PLACEMENT_HISTORY = f"""
WITH points AS (
    SELECT device_name, time, min(dev_place) AS dev_place FROM {ALL_READINGS}
    WHERE device_name IS NOT NULL AND dev_place IS NOT NULL AND time > {EPOCH} GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_name ORDER BY time)
            - row_number() OVER (PARTITION BY device_name, dev_place ORDER BY time) AS stay
    FROM points
)
SELECT device_name, dev_place, min(time) AS valid_from, max(time) AS last_seen,
       lead(min(time)) OVER (PARTITION BY device_name ORDER BY min(time)) AS valid_to
FROM numbered GROUP BY device_name, dev_place, stay
"""
