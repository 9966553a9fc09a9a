"""Batch equivalents of the streaming queries in DuckDB SQL, used by the tests to check their final results."""

from motelake.analytics.sql import LATEST_COLUMNS, QUALIFY_LATEST_PER_DEVICE
from motelake.ingest.sql import VALID_FRAMES
from motelake.rollups.sql import ALL_READINGS, SELECT_HOURLY

STREAM_IMPORT_RESUME = f"""
SELECT line_id, time, device_name, dev_eui, dev_place, gateway_id, rssi, lora_snr, frame_counter,
       temperature, humidity, vdd
FROM ({VALID_FRAMES})
"""

STREAM_HOURLY_ROLLUP = f"""
{SELECT_HOURLY} FROM incoming_readings WHERE arrived_at <= date_trunc('hour', time) + INTERVAL 3 HOUR GROUP BY ALL
"""

LIVE_STORE_ROLLUP = f"""
{SELECT_HOURLY} FROM (FROM {ALL_READINGS} UNION ALL BY NAME FROM ({VALID_FRAMES})) GROUP BY ALL
"""

STREAM_POOR_SIGNAL_WINDOWS = """
WITH placed AS (
    SELECT gateway_id, rssi, lora_snr,
           date_trunc('hour', time) + to_minutes((minute(time) // 15 - unnest([0, 1, 2, 3])) * 15) AS window_start
    FROM incoming_readings WHERE gateway_id IS NOT NULL AND arrived_at <= time + INTERVAL 3 HOUR
)
SELECT gateway_id, window_start, count(*) AS readings,
       count(*) FILTER (rssi < -100 OR lora_snr < 0) AS poor_readings, poor_readings / readings AS poor_share
FROM placed GROUP BY 1, 2
"""

STREAM_LATEST_READINGS = (
    f"SELECT {LATEST_COLUMNS} FROM incoming_readings {QUALIFY_LATEST_PER_DEVICE}"
)

STREAM_TEMPERATURE_ALERTS = """
WITH history AS (
    SELECT device_name, avg(temperature) AS mean_temp, stddev_samp(temperature) AS deviation
    FROM sensor_data GROUP BY ALL HAVING count(DISTINCT temperature) > 1
)
SELECT arrival_id, time, device_name, dev_place, temperature, mean_temp,
       abs(temperature - mean_temp) / deviation AS std_deviations
FROM incoming_readings JOIN history USING (device_name) WHERE std_deviations > 2
"""

STREAM_MOTION_SESSIONS = """
WITH moves AS (
    SELECT device_name, time, acc_motion,
           time > lag(time) OVER (PARTITION BY device_name ORDER BY time) + INTERVAL 30 MINUTE AS opens
    FROM incoming_readings WHERE device_name IS NOT NULL AND acc_motion > 0 AND arrived_at <= time + INTERVAL 3 HOUR
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_name ORDER BY time) AS episode FROM moves)
SELECT device_name, min(time) AS session_start, max(time) AS session_end, count(*) AS motion_events,
       max(acc_motion) AS peak_motion
FROM numbered GROUP BY device_name, episode
"""

STREAM_BATTERY_CHANGES = """
WITH accepted AS (
    SELECT arrival_id, device_name, time, vdd, if(vdd > 3500, 'Good', if(vdd > 3200, 'Fair', 'Low')) AS battery_status
    FROM incoming_readings WHERE device_name IS NOT NULL AND vdd IS NOT NULL
    QUALIFY coalesce(time > max(time) OVER (
        PARTITION BY device_name ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT arrival_id, device_name, time, vdd,
       lag(battery_status) OVER (PARTITION BY device_name ORDER BY time) AS previous_status, battery_status
FROM accepted QUALIFY previous_status IS DISTINCT FROM battery_status
"""
