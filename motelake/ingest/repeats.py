"""Deduplicate reimported rows and repeated receptions of a frame to one reading per transmission."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import time_bucket
from motelake.functions.nulls import all_not_null
from motelake.functions.ordering import ascending_order
from motelake.operators.joins import split_by_candidate_keys, sized_lookup
from motelake.operators.ranking import first_per_key
from motelake.operators.sequences import count_sessions
from motelake.schema import (
    BIGINT,
    READING_COLUMNS,
    READING_SCHEMA,
    concat_schemas,
    make_schema,
)
from motelake.store import SensorStore, Table

CLEAN_TABLE = "sensor_data_clean"
CLEAN_SCHEMA = concat_schemas(READING_SCHEMA, make_schema(copies=BIGINT))

# Columns that describe a transmission, in tie-breaking order for its duplicate rows.
TRANSMISSION_COLUMNS = (
    "time",
    "device_name",
    "dev_eui",
    "frame_counter",
    "dev_place",
    "gateway_id",
    "rssi",
    "lora_snr",
    "temperature",
    "humidity",
    "vdd",
)

_FRAME_KEYS = ("dev_eui", "frame_counter")
_ONE_MINUTE = timedelta(minutes=1)


def deduplicate(
    readings: DataFrame, max_gap: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Keep the earliest row of each transmission, breaking ties by highest RSSI, and add its row count as ``copies``.

    Rows with the same device and frame counter are one transmission while consecutive rows are at most ``max_gap``
    apart; a longer gap means the counter was reset. Rows with a null in either key are never deduplicated.

    Transmissions with duplicates are found by sessionizing on three columns. A prefilter selects the candidate
    rows, so the rest are not shuffled even when there are too many transmissions to broadcast. Only the
    earliest rows are ranked, after map-side deduplication.
    """
    sessions = count_sessions(
        readings.filter(all_not_null(*_FRAME_KEYS)), _FRAME_KEYS, max_gap
    ).filter(F.col("events") > 1)
    # Adding a minute bucket to the join key limits the range join's fan-out, even if a device's counter is stuck.
    minute_buckets = F.sequence(
        time_bucket(_ONE_MINUTE, "start"),
        time_bucket(_ONE_MINUTE, "end"),
        F.lit(_ONE_MINUTE),
    )
    keyed_sessions = sessions.withColumn("frame", F.struct(*_FRAME_KEYS)).drop(
        *_FRAME_KEYS
    )
    session_lookup = sized_lookup(
        keyed_sessions.withColumn("minute", F.explode(minute_buckets))
    )
    join_conditions = [
        F.col("frame") == F.struct(*_FRAME_KEYS),
        F.col("minute") == time_bucket(_ONE_MINUTE),
        F.col("time").between(F.col("start"), F.col("end")),
    ]
    possible_duplicates, unique_rows = split_by_candidate_keys(
        readings,
        [*map(F.col, _FRAME_KEYS), time_bucket(_ONE_MINUTE)],
        session_lookup.select("frame.*", "minute"),
    )
    earliest_rows = possible_duplicates.join(
        session_lookup, join_conditions, "left"
    ).filter(F.col("time") == F.coalesce("start", "time"))

    dedup_keys = [*_FRAME_KEYS, "time"]
    columns_by_precedence = dict.fromkeys([*TRANSMISSION_COLUMNS, *readings.columns])
    tie_breakers = [
        column
        for column in columns_by_precedence
        if column not in (*dedup_keys, "rssi")
    ]
    default_copies = F.lit(1).cast("bigint")
    candidates = earliest_rows.select(
        *readings.columns, F.coalesce("events", default_copies).alias("copies")
    )
    deduplicated = first_per_key(
        candidates,
        dedup_keys,
        [F.desc_nulls_last("rssi"), *ascending_order(*tie_breakers)],
    )
    return unique_rows.withColumn("copies", default_copies).unionByName(deduplicated)


def write_clean_table(store: SensorStore, readings: DataFrame | None = None) -> Table:
    """Overwrite the store's clean table with the deduplicated ``readings``, which default to the readings table."""
    source = store.readings.read() if readings is None else readings
    clean_table = store.side_table(CLEAN_TABLE, CLEAN_SCHEMA, "time")
    clean_table.overwrite(deduplicate(source.selectExpr(*READING_COLUMNS)))
    return clean_table
