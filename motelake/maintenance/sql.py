"""What the maintenance queries without file sizes return, in DuckDB SQL. The tests compare the two."""

from motelake.rollups.sql import ALL_READINGS

CREATE_SENSOR_STORE = f"""
SELECT time::DATE AS chunk_date, count(*) AS readings, count(DISTINCT device_name) AS devices,
       min(time) AS first_time, max(time) AS last_time
FROM {ALL_READINGS} GROUP BY ALL
"""

APPLY_RETENTION = """
SELECT time::DATE AS chunk_date, chunk_date <= DATE '2024-03-02' AS dropped, count(*) AS rows_before,
       if(dropped, 0, rows_before) AS rows_after
FROM sensor_data GROUP BY chunk_date
"""
