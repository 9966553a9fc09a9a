"""Import flat records from radio link tests, whose schema the frame parser does not support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motelake.functions.clock import in_supported_year_range, parse_instant
from motelake.functions.nulls import all_not_null
from motelake.operators.layout import with_pushdown_barrier
from motelake.schema import RADIO_RECORD_SCHEMA, READING_SCHEMA
from motelake.store import Mark, SensorStore, Table

RADIO_QUARANTINE_TABLE = "rejected_radio_records"

# Maps each reading column to its source field in the radio record.
_COLUMN_MAPPING = {
    "time": "time",
    "device_name": "addr",
    "rssi": "rssi",
    "lora_snr": "snr",
    "frequency": "freq",
    "frame_counter": "fcount",
    "vdd": "volt",
    "raw_object": "settings",
}
# Source fields with no matching reading column; these are serialized into the JSON payload.
_SETTING_COLUMNS = ("test", "length", "preamble", "cr", "sf", "bw")


def read_radio_log(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines link test files as radio records. Malformed lines get a null timestamp."""
    file_schema = StructType(
        [field for field in RADIO_RECORD_SCHEMA if field.name != "log_file"]
    )
    return (
        spark.read.schema(file_schema)
        .json(path)
        .select(F.col("_metadata.file_name").alias("log_file"), *file_schema.names)
    )


def get_radio_quarantine_table(store: SensorStore) -> Table:
    """Return the quarantine table for records with a missing or invalid timestamp."""
    return store.side_table(RADIO_QUARANTINE_TABLE, RADIO_RECORD_SCHEMA)


def import_radio_records(
    records: DataFrame, store: SensorStore, mark: Mark | None = None
) -> None:
    """Append one reading per record with a valid ISO 8601 timestamp, and quarantine the remaining records."""
    parsed = records.withColumn(
        "time",
        with_pushdown_barrier(parse_instant(F.col("timestamp"), require_time=True)),
    )
    has_valid_time = all_not_null("time") & in_supported_year_range("time")
    valid_records = parsed.filter(has_valid_time).withColumn(
        "settings", F.to_json(F.struct(*_SETTING_COLUMNS), {"ignoreNullFields": "true"})
    )
    select_exprs = [
        f"CAST({_COLUMN_MAPPING.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in READING_SCHEMA
    ]
    store.append(valid_records.selectExpr(*select_exprs), mark)
    get_radio_quarantine_table(store).append(
        parsed.filter(~has_valid_time).drop("time"), mark
    )
