"""What each import query returns, stated plainly in DuckDB SQL. The tests compare the two."""

from motelake.schema import (
    BOOLEAN,
    DOUBLE,
    FRAME_FIELDS,
    READING_COLUMNS,
    STRING,
    FrameField,
)

_NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _field_value_sql(field: FrameField) -> str:
    kind = f"json_type(doc, '{field.json_path}')"
    text = f"(doc ->> '{field.json_path}')"
    sql_type = field.data_type.simpleString()
    if field.data_type == STRING:
        return f"CASE WHEN {kind} NOT IN ('OBJECT', 'ARRAY') THEN {text} END"
    if field.data_type == BOOLEAN:
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN {text} = 'true' END"
    if field.data_type == DOUBLE:
        return f"try_cast({text} AS DOUBLE)"
    return f"""CASE WHEN {kind} = 'DOUBLE' THEN try_cast(round(try_cast({text} AS DOUBLE)) AS {sql_type})
                    WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS {sql_type}) END"""


_FIELD_VALUES = ", ".join(
    f"{_field_value_sql(field)} AS {field.column}" for field in FRAME_FIELDS
)
_HAS_INVALID_VALUE = " OR ".join(
    f"({field.column} IS NULL AND json_type(doc, '{field.json_path}') <> 'NULL')"
    for field in FRAME_FIELDS
)

# Every log line with its outcome and reading columns. DuckDB takes the first of a repeated key, so the
# top-level members are listed and put back in reverse.
PARSED_LINES = f"""
WITH syntax AS (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS written FROM uplink_log),
reversed AS (
    SELECT line_id, (
        '{{' || string_agg(to_json(key) || ':' || coalesce(value::VARCHAR, 'null'), ',' ORDER BY id DESC) || '}}'
    )::JSON AS members
    FROM (SELECT * FROM syntax WHERE json_type(written) = 'OBJECT'), json_each(written) GROUP BY line_id
),
documents AS (
    SELECT line_id, log_file, line, coalesce(members, written) AS doc FROM syntax LEFT JOIN reversed USING (line_id)
),
converted AS (
    SELECT *, {_FIELD_VALUES}, coalesce((doc -> '$.object')::VARCHAR, '{{}}') AS raw_object,
           CASE WHEN (doc ->> '$._date') <> '' THEN try_cast(doc ->> '$._date' AS TIMESTAMPTZ)
                WHEN json_type(doc, '$._timestamp') IS NULL THEN make_timestamptz(0)
                WHEN json_type(doc, '$._timestamp') IN {_NUMERIC_JSON_TYPES}
                    THEN make_timestamptz(try_cast(try_cast(doc ->> '$._timestamp' AS DOUBLE) * 1000 AS BIGINT))
           END AS time
    FROM documents
)
SELECT *, CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
               WHEN doc IS NULL THEN 'bad_json'
               WHEN json_type(doc) <> 'OBJECT'
                    OR json_type(doc, '$._devLocation') <> 'OBJECT'
                    OR json_type(doc, '$.txInfo') <> 'OBJECT'
                    OR json_type(doc, '$.object') <> 'OBJECT'
                    OR json_type(doc, '$.rxInfo[0].location') <> 'OBJECT'
                    OR (json_exists(doc, '$.rxInfo') AND json_type(doc, '$.rxInfo[0]') IS DISTINCT FROM 'OBJECT')
                   THEN 'bad_shape'
               WHEN time IS NULL OR {_HAS_INVALID_VALUE} THEN 'bad_value'
               ELSE 'valid' END AS outcome
FROM converted
"""

VALID_FRAMES = f"SELECT * FROM ({PARSED_LINES}) WHERE outcome = 'valid'"

IMPORT_UPLINK_LOG = f"SELECT {', '.join(READING_COLUMNS)} FROM ({VALID_FRAMES})"

IMPORT_SUMMARY = f"""
WITH parsed AS ({PARSED_LINES}),
everything AS (
    SELECT time, device_name, dev_place, outcome, outcome = 'valid' AS kept FROM parsed
    UNION ALL SELECT time, device_name, dev_place, NULL, true FROM sensor_data
)
SELECT count(outcome) AS total_lines, count(*) FILTER (outcome = 'valid') AS imported,
       count(*) FILTER (outcome LIKE 'bad%') AS errors,
       round((100 * imported / nullif(total_lines, 0))::DECIMAL(38, 10), 2)::DOUBLE AS success_rate,
       count(*) FILTER (kept) AS total_records,
       min(time::DATE) FILTER (kept) AS earliest_date, max(time::DATE) FILTER (kept) AS latest_date,
       date_diff('day', earliest_date, latest_date)::INTEGER AS days_of_data,
       count(DISTINCT device_name) FILTER (kept) AS unique_devices,
       count(DISTINCT dev_place) FILTER (kept) AS unique_locations
FROM everything
"""

IMPORT_QUARANTINE = f"""
SELECT line_id, log_file, line, outcome AS reason FROM ({PARSED_LINES}) WHERE outcome LIKE 'bad%'
"""

IMPORT_STOP_ON_ERROR = f"""
WITH lines AS (
    SELECT log_file, line_id, outcome,
           min(line_id) FILTER (outcome LIKE 'bad%') OVER (PARTITION BY log_file) AS first_bad_line_id
    FROM ({PARSED_LINES})
)
SELECT log_file, if(first_bad_line_id IS NULL, 'loaded', 'stopped') AS status, first_bad_line_id,
       if(first_bad_line_id IS NULL, count(*) FILTER (outcome = 'valid'),
          count(*) FILTER (outcome = 'valid' AND line_id < first_bad_line_id) // 1000 * 1000) AS rows_loaded
FROM lines GROUP BY log_file, first_bad_line_id
"""

IMPORT_WITHOUT_REPEATS = f"""
SELECT line_id, time, device_name, dev_eui, dev_place, frame_counter, gateway_id, rssi, temperature, humidity, vdd
FROM ({VALID_FRAMES}) f ANTI JOIN sensor_data s
  ON s.time = f.time AND s.dev_eui IS NOT DISTINCT FROM f.dev_eui
 AND s.frame_counter IS NOT DISTINCT FROM f.frame_counter
QUALIFY line_id = min(line_id) OVER (PARTITION BY dev_eui, frame_counter, time)
"""

IMPORT_RADIO_RECORDS = """
SELECT try_cast("timestamp" AS TIMESTAMPTZ) AS time, addr AS device_name, rssi, snr::DOUBLE AS lora_snr,
       freq AS frequency, fcount AS frame_counter, volt AS vdd,
       json_merge_patch('{}', to_json(struct_pack(test, length, preamble, cr, sf, bw)))::VARCHAR AS raw_object
FROM radio_records WHERE time IS NOT NULL
"""

INGEST_REPORT = f"""
SELECT log_file, count(*) AS total_lines, count(*) FILTER (outcome = 'valid') AS valid,
       count(*) FILTER (outcome = 'blank') AS blank, count(*) FILTER (outcome = 'bad_json') AS bad_json,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape, count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'valid' AND epoch_us(time) = 0) AS undated,
       round((100 * valid / total_lines)::DECIMAL(38, 10), 2)::DOUBLE AS success_rate
FROM ({PARSED_LINES}) GROUP BY log_file
"""

GATEWAY_RECEPTION_STATS = f"""
WITH entries AS (
    SELECT line_id, doc -> '$.rxInfo[0].gatewayID' AS first_id, unnest(doc -> '$.rxInfo[*]') AS entry
    FROM ({VALID_FRAMES})
),
heard AS (
    SELECT line_id, entry ->> '$.gatewayID' AS gateway_id, bool_or((entry -> '$.gatewayID') = first_id) AS is_first,
           max(try_cast(entry ->> '$.rssi' AS DOUBLE)) FILTER (json_type(entry, '$.rssi') IN {_NUMERIC_JSON_TYPES}) AS level
    FROM entries WHERE json_type(entry, '$.gatewayID') = 'VARCHAR' GROUP BY 1, 2
),
compared AS (
    SELECT *, max(level) OVER frame AS best, count(*) OVER frame AS receivers
    FROM heard WINDOW frame AS (PARTITION BY line_id)
)
SELECT gateway_id, count(*) AS frames_heard, count(*) FILTER (is_first) AS listed_first,
       count(*) FILTER (level = best) AS strongest, count(*) FILTER (receivers = 1) AS sole_receiver,
       avg(level) AS avg_rssi
FROM compared GROUP BY ALL
"""

DEDUPLICATE_READINGS = """
WITH ordered AS (
    SELECT time, device_name, dev_eui, frame_counter, dev_place, gateway_id, rssi, lora_snr, temperature, humidity,
           vdd, row_number() OVER frame AS position,
           dev_eui IS NULL OR frame_counter IS NULL
               OR coalesce(time > lag(time) OVER frame + INTERVAL 5 SECOND, true) AS opens,
           count(*) OVER (PARTITION BY dev_eui, frame_counter) AS total
    FROM sensor_data
    WINDOW frame AS (
        PARTITION BY dev_eui, frame_counter
        ORDER BY time, rssi DESC NULLS LAST, device_name, dev_place, gateway_id, lora_snr, temperature, humidity, vdd
    )
)
SELECT * EXCLUDE (position, opens, total),
       lead(position, 1, total + 1) OVER (PARTITION BY dev_eui, frame_counter ORDER BY position) - position AS copies
FROM ordered WHERE opens
"""
