"""What each workflow query returns, stated plainly in DuckDB SQL. The tests compare the two."""

from motelake.analytics.sql import (
    AVG_HUMIDITY,
    AVG_TEMP,
    GATEWAY_POSITIONS,
    REPORT_TIME,
    TEMP_RANGE,
)
from motelake.ingest.sql import VALID_FRAMES
from motelake.rollups.sql import (
    ALL_READINGS,
    REFRESH_WINDOW_PREDICATE,
    MAINTENANCE_TIME,
)

DAILY_SUMMARY = f"""
SELECT date_trunc('day', time) AS day, device_name, dev_place, count(*) AS reading_count,
       {AVG_TEMP}, {TEMP_RANGE}, {AVG_HUMIDITY}, round(avg(vdd))::INTEGER AS avg_battery_mv
FROM sensor_data GROUP BY ALL
"""

SQL_OVER_VIEWS = """
SELECT device_name, count(*) AS readings, count(DISTINCT date_trunc('week', time)) AS weeks,
       count(DISTINCT (date_trunc('hour', time), dev_place)) AS hourly_rows,
       count(DISTINCT (time::DATE, dev_place)) AS daily_rows, max(time) AS latest_time
FROM sensor_data GROUP BY ALL
"""

SQL_TIME_RANGE = f"""
SELECT device_name, count(*) AS week_readings, min(temperature) AS week_min_temp, max(temperature) AS week_max_temp,
       count(*) FILTER (in_day) AS day_readings,
       count(DISTINCT epoch_us(time) // 900000000) FILTER (in_day) AS day_quarters,
       mean(temperature) FILTER (in_day) AS day_avg_temp
FROM (SELECT *, time > {REPORT_TIME} - INTERVAL 24 HOUR AS in_day FROM sensor_data)
WHERE date_trunc('hour', time) > {REPORT_TIME} - INTERVAL 7 DAY GROUP BY ALL
"""

EXPORT_SQL_CSV = """
SELECT time, time::DATE AS day, device_name, dev_place, frequency, adr, vdd, temperature, raw_object,
       count(*) OVER bucket AS hour_readings, mean(temperature) OVER bucket AS hour_avg_temperature
FROM sensor_data WINDOW bucket AS (PARTITION BY date_trunc('hour', time), device_name, dev_place)
"""

LOOKUP_READINGS = """
WITH found AS (
    SELECT unnest([
        CASE WHEN device_name = 'bench-rig-01' AND time >= '2025-02-27 00:00:00+00'
                  AND time < '2025-03-02 06:30:00+00' THEN 'device' END,
        CASE WHEN dev_eui = '02e0000000000001' AND time < '2024-03-18 00:00:00+00' THEN 'unit' END,
        CASE WHEN dev_place = 'test hall' AND time >= '2025-03-02 10:10:00+00' THEN 'place' END,
        CASE WHEN gateway_id = '02a0000000000001' AND time >= '2025-02-01 00:00:00+00'
                  AND time < '2025-03-03 00:00:00+00' THEN 'gateway' END
    ]) AS lookup, time, device_name, dev_eui, dev_place, gateway_id, temperature, humidity, vdd, rssi
    FROM sensor_data
)
SELECT * FROM found WHERE lookup IS NOT NULL
"""

EXPORT_READINGS_CSV = """
SELECT time, device_name, dev_place, temperature, humidity
FROM sensor_data WHERE epoch_us(time) > epoch_us(TIMESTAMPTZ '2021-06-01 00:00:00+00')
"""

EXPORT_DAILY_CSV = """
SELECT date_trunc('day', time) AS day, dev_place, mean(temperature) AS avg_temp, mean(humidity) AS avg_humidity
FROM sensor_data GROUP BY ALL
"""

GATEWAY_MAP_SITES = f"""
WITH rounded AS (
    SELECT gateway_id, printf('%.6f', gateway_latitude)::DOUBLE + 0.0 AS latitude,
           printf('%.6f', gateway_longitude)::DOUBLE + 0.0 AS longitude
    FROM ({GATEWAY_POSITIONS})
)
SELECT printf('%.6f,%.6f', latitude, longitude) AS location_key, latitude, longitude,
       list(gateway_id ORDER BY gateway_id NULLS LAST) AS gateway_ids, count(*) AS gateway_count
FROM rounded GROUP BY latitude, longitude
"""

LOG_TO_DASHBOARD = f"""
WITH readings AS (
    SELECT device_name, time, dev_place, temperature, humidity, vdd FROM sensor_data
    UNION ALL SELECT device_name, time, dev_place, temperature, humidity, vdd FROM ({VALID_FRAMES})
)
SELECT *, count(*) OVER (PARTITION BY device_name) AS records, count(*) OVER bucket AS hour_readings,
       avg(temperature) OVER bucket AS hour_avg_temperature
FROM readings WINDOW bucket AS (PARTITION BY device_name, dev_place, date_trunc('hour', time))
QUALIFY row_number() OVER (PARTITION BY device_name ORDER BY time DESC, dev_place, temperature, humidity, vdd) = 1
"""

SCHEDULED_UPKEEP = f"""
SELECT time::DATE AS chunk_date,
       CASE WHEN chunk_date <= DATE '2024-03-02' THEN 'dropped'
            WHEN chunk_date <= DATE '2025-02-23' THEN 'compacted' ELSE 'fresh' END AS state,
       if(state = 'dropped', 0, count(*)) AS readings,
       count(*) FILTER (arrived_at IS NULL OR ({REFRESH_WINDOW_PREDICATE})) AS rolled_up_readings
FROM {ALL_READINGS} WHERE arrived_at IS NULL OR arrived_at <= {MAINTENANCE_TIME} GROUP BY chunk_date
"""
