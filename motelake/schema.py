"""Explicit schemas for the inputs and stored tables. The library never uses schema inference."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


class FrameField(NamedTuple):
    """Maps a reading column to its JSON path in an uplink frame."""

    column: str
    data_type: DataType
    json_path: str


# Fields of an uplink frame. The reading schema prepends `time` and appends `raw_object`.
FRAME_FIELDS = (
    FrameField("application_name", STRING, "$.applicationName"),
    FrameField("device_name", STRING, "$.deviceName"),
    FrameField("dev_eui", STRING, "$.devEUI"),
    FrameField("dev_latitude", DOUBLE, "$._devLocation.latitude"),
    FrameField("dev_longitude", DOUBLE, "$._devLocation.longitude"),
    FrameField("dev_altitude", DOUBLE, "$._devLocation.altitude"),
    FrameField("dev_place", STRING, "$._devLocation.place"),
    FrameField("gateway_id", STRING, "$.rxInfo[0].gatewayID"),
    FrameField("gateway_latitude", DOUBLE, "$.rxInfo[0].location.latitude"),
    FrameField("gateway_longitude", DOUBLE, "$.rxInfo[0].location.longitude"),
    FrameField("gateway_altitude", DOUBLE, "$.rxInfo[0].location.altitude"),
    FrameField("rssi", INT, "$.rxInfo[0].rssi"),
    FrameField("lora_snr", DOUBLE, "$.rxInfo[0].loRaSNR"),
    FrameField("frequency", BIGINT, "$.txInfo.frequency"),
    FrameField("data_rate", INT, "$.txInfo.dr"),
    FrameField("adr", BOOLEAN, "$.adr"),
    FrameField("frame_counter", INT, "$.fCnt"),
    FrameField("f_port", INT, "$.fPort"),
    FrameField("temperature", DOUBLE, "$.object.temperature"),
    FrameField("humidity", DOUBLE, "$.object.humidity"),
    FrameField("dewpoint", DOUBLE, "$.object.dewpoint"),
    FrameField("vdd", INT, "$.object.vdd"),
    FrameField("acc_motion", INT, "$.object.accMotion"),
    FrameField("digital", INT, "$.object.digital"),
    FrameField("waterleak", INT, "$.object.waterleak"),
    FrameField("pulse_abs", INT, "$.object.pulseAbs"),
    FrameField("x", INT, "$.object.x"),
    FrameField("y", INT, "$.object.y"),
    FrameField("z", INT, "$.object.z"),
    FrameField("redundancy", INT, "$._redundancy"),
    FrameField("topic", STRING, "$._topic"),
    FrameField("raw_data", STRING, "$.data"),
)

# Temperatures are in degrees Celsius, humidity in percent, vdd in millivolts, rssi in dBm.
READING_SCHEMA = make_schema(
    time=TIMESTAMP,
    **{field.column: field.data_type for field in FRAME_FIELDS},
    raw_object=STRING,
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

ARRIVAL_SCHEMA = concat_schemas(
    make_schema(arrival_id=BIGINT, arrived_at=TIMESTAMP), READING_SCHEMA
)

ORIGIN_SCHEMA = make_schema(line_id=BIGINT, log_file=STRING)
LOG_LINE_SCHEMA = concat_schemas(ORIGIN_SCHEMA, make_schema(line=STRING))

HOURLY_KEYS = ("hour", "device_name", "dev_place")
HOURLY_SCHEMA = make_schema(
    hour=TIMESTAMP,
    device_name=STRING,
    dev_place=STRING,
    avg_temperature=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    min_humidity=DOUBLE,
    max_humidity=DOUBLE,
    avg_battery=DOUBLE,
    reading_count=BIGINT,
)

LATEST_COLUMNS = (
    "device_name",
    "dev_place",
    "time",
    "temperature",
    "humidity",
    "dewpoint",
    "vdd",
    "rssi",
    "lora_snr",
)

RADIO_RECORD_SCHEMA = make_schema(
    log_file=STRING,
    addr=STRING,
    rssi=INT,
    snr=INT,
    fcount=INT,
    volt=INT,
    test=INT,
    timestamp=STRING,
    freq=BIGINT,
    length=INT,
    preamble=INT,
    cr=STRING,
    sf=INT,
    bw=INT,
)

WEATHER_SCHEMA = make_schema(
    observed_at=TIMESTAMP,
    air_temperature=DOUBLE,
    air_humidity=DOUBLE,
    rain_rate=DOUBLE,
    wind_speed=DOUBLE,
)
