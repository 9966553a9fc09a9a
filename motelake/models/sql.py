"""What the models with one right answer return, in DuckDB SQL. The tests compare the two."""

from motelake.analytics.sql import EPOCH

BATTERY_LIFE_FORECAST = f"""
WITH daily AS (
    SELECT dev_eui, time::DATE AS day, avg(vdd) AS mv
    FROM sensor_data WHERE dev_eui IS NOT NULL AND vdd IS NOT NULL AND time > {EPOCH} GROUP BY ALL
),
aged AS (SELECT *, day - max(day) OVER (PARTITION BY dev_eui) AS ago FROM daily)
SELECT dev_eui, count(*) AS days, max(day) AS last_day,
       if(min(mv) = max(mv), 0, regr_slope(mv, ago)) AS mv_per_day, regr_intercept(mv, ago) AS fitted_mv,
       CASE WHEN mv_per_day <= -0.01 THEN greatest((3200 - fitted_mv) / mv_per_day, 0) END AS days_to_low
FROM aged GROUP BY dev_eui HAVING count(*) >= 3
"""

PATH_LOSS_MODEL = """
WITH samples AS (
    SELECT gateway_id, rssi,
           2 * 6371 * asin(sqrt(
               sin(radians(gateway_latitude - dev_latitude) / 2) ^ 2
               + cos(radians(dev_latitude)) * cos(radians(gateway_latitude))
                 * sin(radians(gateway_longitude - dev_longitude) / 2) ^ 2
           )) AS km
    FROM sensor_data WHERE gateway_id IS NOT NULL AND rssi IS NOT NULL AND km BETWEEN 0.01 AND 50
),
fits AS (
    SELECT gateway_id, regr_intercept(rssi, log10(km)) AS rssi_at_1km,
           regr_slope(rssi, -10 * log10(km)) AS loss_exponent
    FROM samples GROUP BY ALL HAVING count(*) >= 10 AND max(km) >= 1.1 * min(km)
)
SELECT gateway_id, count(*) AS samples, rssi_at_1km, loss_exponent,
       sqrt(avg((rssi - rssi_at_1km + 10 * loss_exponent * log10(km)) ^ 2)) AS rmse
FROM samples JOIN fits USING (gateway_id) GROUP BY ALL
"""

CLIPPED_TEMPERATURE_BASELINE = """
WITH RECURSIVE survivors AS (
    SELECT device_name, temperature, 0 AS clippings
    FROM sensor_data WHERE device_name IS NOT NULL AND temperature IS NOT NULL
    UNION ALL (
        SELECT device_name, temperature, clippings + 1 FROM survivors WHERE clippings < 10
        WINDOW device AS (PARTITION BY device_name)
        QUALIFY min(temperature) OVER device = max(temperature) OVER device
             OR abs(temperature - avg(temperature) OVER device) <= 3 * stddev_samp(temperature) OVER device
    )
),
stages AS (
    SELECT device_name, clippings, count(*) AS n, avg(temperature) AS mean, stddev_samp(temperature) AS deviation
    FROM survivors GROUP BY ALL
)
SELECT device_name, min(n) AS kept, max(n) - min(n) AS dropped, (count(DISTINCT n) - 1)::INTEGER AS rounds,
       last(mean ORDER BY clippings) AS mean_temp, last(deviation ORDER BY clippings) AS std_dev
FROM stages GROUP BY ALL
"""
