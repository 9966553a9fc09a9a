"""What each analytics query returns, stated plainly in DuckDB SQL. The tests compare the two."""

# Two decimals, halves away from zero, after the noise of binary addition is dropped.
AVG_TEMP = "round(avg(temperature)::DECIMAL(38, 10), 2)::DOUBLE AS avg_temp"
AVG_HUMIDITY = "round(avg(humidity)::DECIMAL(38, 10), 1)::DOUBLE AS avg_humidity"
TEMP_RANGE = """round(min(temperature)::DECIMAL(38, 10), 2)::DOUBLE AS min_temp,
       round(max(temperature)::DECIMAL(38, 10), 2)::DOUBLE AS max_temp"""

REPORT_TIME = "TIMESTAMPTZ '2025-03-03 10:10:00+00'"
EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

LATEST_COLUMNS = (
    "device_name, dev_place, time, temperature, humidity, dewpoint, vdd, rssi, lora_snr"
)
QUALIFY_LATEST_PER_DEVICE = """QUALIFY row_number() OVER (
    PARTITION BY device_name ORDER BY time DESC, dev_place, temperature, humidity, dewpoint, vdd, rssi, lora_snr
) = 1"""

TOTAL_RECORDS = "SELECT count(*) AS total_records FROM sensor_data"

DATE_RANGE = """
SELECT min(time::DATE) AS earliest_date, max(time::DATE) AS latest_date,
       date_diff('day', earliest_date, latest_date)::INTEGER AS days_of_data
FROM sensor_data
"""

DISTINCT_COUNTS = """
SELECT count(DISTINCT device_name) AS unique_devices, count(DISTINCT dev_place) AS unique_locations
FROM sensor_data
"""

DEVICE_SUMMARY = """
SELECT device_name, dev_place, count(*) AS records,
       min(time::DATE) AS first_reading, max(time::DATE) AS last_reading
FROM sensor_data GROUP BY ALL
"""

DEVICE_RECORD_COUNTS = (
    "SELECT device_name, dev_place, count(*) AS records FROM sensor_data GROUP BY ALL"
)

RECORDS_PER_DEVICE = """
SELECT device_name, dev_eui, dev_place, count(*) AS record_count,
       min(time::DATE) AS first_reading, max(time::DATE) AS last_reading
FROM sensor_data GROUP BY ALL
"""

LATEST_READINGS = (
    f"SELECT {LATEST_COLUMNS} FROM sensor_data {QUALIFY_LATEST_PER_DEVICE}"
)

RECENT_READINGS = """
SELECT time, device_name, dev_place, temperature, humidity, vdd AS battery_mv
FROM sensor_data ORDER BY 1 DESC, 2, 3, 4, 5, 6 LIMIT 10
"""

TEMPERATURE_BY_PLACE = f"""
SELECT dev_place, count(temperature) AS readings, {AVG_TEMP}, {TEMP_RANGE},
       round(stddev_samp(temperature)::DECIMAL(38, 10), 2)::DOUBLE AS std_dev
FROM sensor_data GROUP BY ALL HAVING readings > 0
"""

HUMIDITY_BY_PLACE = f"""
SELECT dev_place, {AVG_HUMIDITY},
       round(min(humidity)::DECIMAL(38, 10), 1)::DOUBLE AS min_humidity,
       round(max(humidity)::DECIMAL(38, 10), 1)::DOUBLE AS max_humidity
FROM sensor_data GROUP BY ALL HAVING count(humidity) > 0
"""

DAILY_TEMPERATURE = f"""
SELECT date_trunc('day', time) AS day, dev_place, {AVG_TEMP}, {TEMP_RANGE}
FROM sensor_data GROUP BY ALL HAVING count(temperature) > 0
"""

DAILY_HUMIDITY = f"""
SELECT date_trunc('day', time) AS day, dev_place, {AVG_HUMIDITY}
FROM sensor_data GROUP BY ALL HAVING count(humidity) > 0
"""

DAILY_CLIMATE = f"""
SELECT date_trunc('day', time) AS day, dev_place,
       round(avg(temperature)::DECIMAL(38, 10), 1)::DOUBLE AS avg_temp, {AVG_HUMIDITY}
FROM sensor_data GROUP BY ALL
"""

HOURLY_TEMPERATURE = f"""
SELECT date_trunc('hour', time) AS hour, device_name, {AVG_TEMP}
FROM sensor_data WHERE time > {REPORT_TIME} - INTERVAL 24 HOUR
GROUP BY ALL HAVING count(temperature) > 0
"""

QUARTER_HOUR_SUMMARY = f"""
SELECT date_trunc('hour', time) + to_minutes(minute(time) // 15 * 15) AS interval_start, device_name,
       {AVG_TEMP}, {AVG_HUMIDITY}, count(*) AS reading_count
FROM sensor_data WHERE time > {REPORT_TIME} - INTERVAL 24 HOUR GROUP BY ALL
"""

WEEKLY_SUMMARY = f"""
SELECT date_trunc('week', time) AS week, dev_place, {AVG_TEMP}, {AVG_HUMIDITY}, count(*) AS readings
FROM sensor_data GROUP BY ALL
"""

MOVING_AVERAGE = """
WITH daily AS (
    SELECT date_trunc('day', time) AS day, device_name, avg(temperature) AS mean
    FROM sensor_data GROUP BY ALL HAVING mean IS NOT NULL
)
SELECT day, device_name, round(mean::DECIMAL(38, 10), 2)::DOUBLE AS daily_avg_temp,
       round((avg(mean) OVER last_days)::DECIMAL(38, 10), 2)::DOUBLE AS moving_avg_7day
FROM daily WINDOW last_days AS (PARTITION BY device_name ORDER BY day ROWS 6 PRECEDING)
"""

TEMPERATURE_EXTREMES = """
SELECT time, device_name, dev_place, temperature FROM sensor_data
QUALIFY temperature IN (min(temperature) OVER (), max(temperature) OVER ())
"""

TEMPERATURE_ANOMALIES = """
SELECT time, device_name, dev_place, temperature, avg(temperature) OVER device AS mean_temp,
       abs(temperature - mean_temp) / stddev_samp(temperature) OVER device AS std_deviations
FROM sensor_data WHERE device_name IS NOT NULL
WINDOW device AS (PARTITION BY device_name)
QUALIFY min(temperature) OVER device < max(temperature) OVER device AND std_deviations > 2
"""

TEMPERATURE_HUMIDITY_CORR = """
SELECT dev_place,
       CASE WHEN count(DISTINCT temperature) > 1 AND count(DISTINCT humidity) > 1
            THEN round(corr(temperature, humidity), 3) END AS temp_humidity_correlation,
       count(*) AS sample_size
FROM sensor_data WHERE temperature + humidity IS NOT NULL GROUP BY ALL
"""

BATTERY_STATUS = """
SELECT device_name, dev_place, max(time) AS last_reading, max(vdd) AS current_battery_mv,
       if(current_battery_mv > 3500, 'Good', if(current_battery_mv > 3200, 'Fair', 'Low')) AS battery_status
FROM sensor_data WHERE vdd IS NOT NULL GROUP BY 1, 2
"""

BATTERY_SUMMARY = """
SELECT device_name, dev_place, max(time) AS last_reading, max(vdd) AS last_battery_mv,
       round(avg(vdd))::INTEGER AS avg_battery_mv
FROM sensor_data WHERE vdd IS NOT NULL GROUP BY ALL
"""

DAILY_BATTERY = """
SELECT date_trunc('day', time) AS day, device_name, round(avg(vdd))::INTEGER AS avg_battery_mv
FROM sensor_data GROUP BY ALL HAVING count(vdd) > 0
"""

MOTION_SUMMARY = """
SELECT device_name, dev_place, count(CASE WHEN acc_motion > 0 THEN 1 END) AS motion_events,
       count(*) AS total_readings,
       round((100 * motion_events / total_readings)::DECIMAL(38, 10), 2)::DOUBLE AS motion_percentage
FROM sensor_data GROUP BY 1, 2
"""

RECENT_MOTION = """
SELECT time, device_name, dev_place, acc_motion, x, y, z
FROM sensor_data WHERE acc_motion > 50 ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7 LIMIT 20
"""

DEVICE_HEALTH_BOARD = f"""
WITH flagged AS (
    SELECT *, time > {REPORT_TIME} - INTERVAL 7 DAY AS this_week FROM sensor_data WHERE device_name IS NOT NULL
)
SELECT device_name, max(time) AS last_seen, last_seen <= {REPORT_TIME} - INTERVAL 24 HOUR AS silent,
       first(vdd ORDER BY time DESC, vdd) FILTER (vdd IS NOT NULL) AS battery_mv,
       CASE WHEN battery_mv > 3500 THEN 'Good' WHEN battery_mv > 3200 THEN 'Fair'
            WHEN battery_mv IS NOT NULL THEN 'Low' END AS battery_status,
       count(*) FILTER (this_week) AS week_readings,
       count(*) FILTER (this_week AND (rssi < -100 OR lora_snr < 0)) AS week_poor_signal,
       count(*) FILTER (this_week AND acc_motion > 0) AS week_motion,
       count(*) FILTER (this_week AND temperature IS NULL) AS week_missing_temp
FROM flagged GROUP BY device_name
"""

SIGNAL_BY_DEVICE = """
SELECT device_name, dev_place, round(avg(rssi)::DECIMAL(38, 10), 1)::DOUBLE AS avg_rssi,
       round(avg(lora_snr)::DECIMAL(38, 10), 1)::DOUBLE AS avg_snr, count(*) AS readings
FROM sensor_data WHERE rssi IS NOT NULL GROUP BY ALL
"""

POOR_SIGNAL = """
SELECT time, device_name, dev_place, rssi, lora_snr FROM sensor_data WHERE rssi < -100 OR lora_snr < 0
"""

SIGNAL_WEATHER_CORR = """
WITH observations AS (
    SELECT observed_at, avg(rain_rate::DECIMAL(38, 10)) AS rain
    FROM weather_obs WHERE rain_rate IS NOT NULL GROUP BY ALL
)
SELECT device_name, gateway_id, count(*) AS pairs,
       avg(rssi) FILTER (rain <= 0) AS dry_rssi, avg(rssi) FILTER (rain > 0) AS wet_rssi,
       CASE WHEN count(DISTINCT rssi) > 1 AND count(DISTINCT rain) > 1 THEN corr(rssi, rain) END
           AS rain_correlation
FROM sensor_data ASOF JOIN observations ON time >= observed_at
WHERE device_name IS NOT NULL AND gateway_id IS NOT NULL AND rssi IS NOT NULL
  AND time <= observed_at + INTERVAL 3 HOUR
GROUP BY ALL
"""

NULL_PROFILE = """
WITH counts AS (
    SELECT unnest(['temperature', 'humidity', 'vdd']) AS field,
           count(*) - unnest([count(temperature), count(humidity), count(vdd)]) AS null_count,
           count(*) AS total_count
    FROM sensor_data
)
SELECT *, round((100 * null_count / nullif(total_count, 0))::DECIMAL(38, 10), 2)::DOUBLE AS null_percentage
FROM counts
"""

READINGS_PER_DAY = """
SELECT day, sum(n)::BIGINT AS readings, count(device_name) AS active_devices
FROM (SELECT time::DATE AS day, device_name, count(*) AS n FROM sensor_data GROUP BY ALL)
GROUP BY ALL
"""

DATA_GAPS = """
WITH busy AS (SELECT time::DATE AS day, count(*) AS readings FROM sensor_data GROUP BY ALL),
steps AS (SELECT day, lead(day) OVER (ORDER BY day) - day AS to_next FROM busy)
SELECT day, readings FROM busy WHERE readings < 100
UNION ALL
SELECT day + unnest(range(1, to_next))::INTEGER, 0 FROM steps
"""

DEVICE_OUTAGES = f"""
WITH heard AS (
    SELECT DISTINCT device_name, time FROM sensor_data
    WHERE device_name IS NOT NULL AND time > {EPOCH} AND time <= {REPORT_TIME}
)
SELECT device_name, time AS silent_from,
       lead(time) OVER (PARTITION BY device_name ORDER BY time) AS silent_until,
       (epoch_us(coalesce(silent_until, {REPORT_TIME})) - epoch_us(time)) / 3600e6 AS silent_hours
FROM heard QUALIFY silent_hours > 3
"""

HOURLY_GAP_FILL = """
WITH measured AS (
    SELECT device_name, date_trunc('hour', time) AS hour, avg(temperature) AS avg_temperature,
           count(*) AS reading_count
    FROM sensor_data WHERE device_name IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER later) AS apart,
           lead(avg_temperature) OVER later AS following
    FROM measured WINDOW later AS (PARTITION BY device_name ORDER BY hour)
),
steps AS (SELECT *, unnest(range(1, apart)) AS step FROM gaps WHERE apart <= 6)
SELECT *, false AS filled FROM measured
UNION ALL
SELECT device_name, hour + to_hours(step), (avg_temperature * (apart - step) + following * step) / apart, 0, true
FROM steps
"""

FRAME_LOSS = f"""
WITH steps AS (
    SELECT dev_eui, time::DATE AS day,
           frame_counter::BIGINT - lag(frame_counter) OVER (PARTITION BY dev_eui ORDER BY time, frame_counter)
               AS step
    FROM sensor_data WHERE dev_eui IS NOT NULL AND frame_counter IS NOT NULL AND time > {EPOCH}
)
SELECT dev_eui, day, count(*) FILTER (step IS DISTINCT FROM 0) AS received,
       coalesce(sum(step - 1) FILTER (step > 0), 0)::BIGINT AS lost, count(*) FILTER (step < 0) AS restarts,
       lost / nullif(lost + received, 0) AS loss_rate
FROM steps GROUP BY dev_eui, day
"""

GATEWAY_POSITIONS = """
SELECT gateway_id, gateway_latitude, gateway_longitude
FROM sensor_data WHERE gateway_latitude + gateway_longitude IS NOT NULL GROUP BY ALL
"""

GATEWAY_OVERVIEW = f"""
SELECT count(*) AS gateway_records, count(DISTINCT (gateway_latitude, gateway_longitude)) AS unique_locations,
       count(DISTINCT [gateway_id]) AS unique_gateways,
       avg(gateway_latitude) AS center_latitude, avg(gateway_longitude) AS center_longitude
FROM ({GATEWAY_POSITIONS})
"""

GATEWAY_LOCATIONS = f"""
SELECT gateway_id,
       list_sort(list(struct_pack(latitude := gateway_latitude, longitude := gateway_longitude))) AS positions,
       count(*) AS location_count, count(*) > 1 AS multiple_locations
FROM ({GATEWAY_POSITIONS}) GROUP BY ALL
"""

GATEWAY_SITE_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT gateway_id, gateway_latitude AS lat, gateway_longitude AS lon,
           dense_rank() OVER (ORDER BY gateway_latitude, gateway_longitude) AS id
    FROM ({GATEWAY_POSITIONS}) WHERE abs(gateway_latitude) <= 90 AND abs(gateway_longitude) <= 180
),
positions AS (SELECT DISTINCT id, lat, lon FROM records),
links AS (
    SELECT p.id AS a, q.id AS b FROM positions p JOIN positions q ON q.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001
    WHERE sin(radians(q.lat - p.lat) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(q.lat)) * sin(radians(q.lon - p.lon) / 2) ^ 2
        <= sin(100 / (2 * 6371000)) ^ 2
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
members AS (SELECT a AS id, min(b) AS site FROM reached GROUP BY a),
sites AS (
    SELECT site, arg_min(lat, id) AS site_latitude, arg_min(lon, id) AS site_longitude,
           count(DISTINCT id) AS site_positions, count(DISTINCT gateway_id) AS site_gateways
    FROM records JOIN members USING (id) GROUP BY site
)
SELECT lat AS gateway_latitude, lon AS gateway_longitude, sites.* EXCLUDE (site)
FROM positions JOIN members USING (id) JOIN sites USING (site)
"""

COVERAGE_ISLANDS = """
WITH RECURSIVE heard AS (
    SELECT DISTINCT ['device', device_name] AS device, ['gateway', gateway_id] AS gateway
    FROM sensor_data WHERE device_name IS NOT NULL AND gateway_id IS NOT NULL
),
links AS (SELECT device AS a, gateway AS b FROM heard UNION SELECT gateway, device FROM heard),
reached AS (
    SELECT gateway AS node, gateway[2] AS origin FROM heard
    UNION SELECT b, origin FROM reached JOIN links ON a = node
),
nodes AS (SELECT node[1] AS node_type, node[2] AS node_id, min(origin) AS island FROM reached GROUP BY ALL)
SELECT *, count(*) FILTER (node_type = 'device') OVER (PARTITION BY island) AS island_devices,
       count(*) FILTER (node_type = 'gateway') OVER (PARTITION BY island) AS island_gateways
FROM nodes
"""

PAYLOAD_MEMBERS = """
SELECT time, device_name, dev_place, raw_object, member.key, member.type, member.value
FROM (SELECT * FROM sensor_data WHERE try(json_type(raw_object)) = 'OBJECT'), json_each(raw_object) AS member
"""

PAYLOAD_KEY_PROFILE = f"""
SELECT key AS payload_key,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS value_type,
       count(*) AS readings, count(DISTINCT device_name) AS devices,
       min(time) AS first_seen, max(time) AS last_seen
FROM ({PAYLOAD_MEMBERS}) GROUP BY ALL
"""

SEARCH_PAYLOAD = f"""
SELECT CASE WHEN key = 'co2' THEN 'has_co2'
            WHEN key = 'door' AND value::VARCHAR = '"open"' THEN 'door_open'
            WHEN key = 'waterleak' AND try_cast(value::VARCHAR AS DOUBLE) = 1 THEN 'leak' END AS search_name,
       time, device_name, dev_place, raw_object
FROM ({PAYLOAD_MEMBERS}) WHERE search_name IS NOT NULL
"""

RADIO_DELIVERY_RATIO = """
SELECT log_file, addr, test, min(freq) AS freq, min(sf) AS sf,
       max(max(fcount::BIGINT)) OVER trial - min(min(fcount)) OVER trial + 1 AS transmitted,
       count(DISTINCT fcount) AS received, received / transmitted AS delivery_ratio
FROM radio_records WHERE addr IS NOT NULL AND fcount IS NOT NULL AND test IS NOT NULL
GROUP BY log_file, addr, test WINDOW trial AS (PARTITION BY log_file, addr)
"""

RADIO_CHANNEL_PROFILE = """
SELECT freq, sf, hour(try_cast("timestamp" AS TIMESTAMPTZ))::INTEGER AS hour_of_day, count(*) AS records,
       avg(rssi) AS avg_rssi, avg(snr) AS avg_snr, median(snr) AS median_snr
FROM radio_records WHERE hour_of_day IS NOT NULL GROUP BY ALL
"""
