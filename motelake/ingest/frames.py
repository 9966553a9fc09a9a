"""Parse and validate log lines as readings.

A whitespace-only line is blank. Any other line is a valid frame if it passes three checks:

* ``bad_json``: the line must be exactly one JSON value. For duplicate keys, the last value is used.
* ``bad_shape``: the value must be an object, as must each nested section that is present. An explicit null
  counts as present, and ``rxInfo`` is an array of which only the first element is checked.
* ``bad_value``: the timestamp must be parseable, and each value must be castable to its column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import EPOCH, in_supported_year_range, parse_instant
from motelake.functions.numbers import percentage
from motelake.ingest.frame_format import (
    BAD_JSON,
    BAD_SHAPE,
    BAD_VALUE,
    trimmed_line,
    with_frame_values,
)
from motelake.operators.layout import with_pushdown_barrier
from motelake.schema import READING_COLUMNS

VALID = "valid"
BLANK = "blank"


def parse_frames(lines: DataFrame, require_time: bool = False) -> DataFrame:
    """Parse each ``line`` and add its ``outcome`` and the 34 reading columns.

    The outcome is ``valid``, ``blank`` or the name of the first failed check; the reading columns are only
    meaningful for valid lines. A frame with no timestamp defaults to the Unix epoch, or is rejected if ``require_time``.
    """
    has_valid_time = in_supported_year_range("time")
    outcome = (
        F.when(
            F.col("fault").isNull(), F.when(has_valid_time, VALID).otherwise(BAD_VALUE)
        )
        .when(trimmed_line() == "", BLANK)
        .otherwise(F.col("fault"))
    )
    return (
        with_frame_values(lines)
        .withColumn("time", with_pushdown_barrier(_event_time(require_time)))
        .withColumns(
            {"outcome": outcome, "time": F.when(has_valid_time, F.col("time"))}
        )
        .selectExpr(*lines.columns, "outcome", *READING_COLUMNS)
    )


def is_valid() -> Column:
    """Return whether a parsed line is a valid frame."""
    return F.col("outcome") == VALID


def is_rejected() -> Column:
    """Return whether a parsed line failed validation."""
    return F.col("outcome").isin(BAD_JSON, BAD_SHAPE, BAD_VALUE)


def select_valid_readings(parsed: DataFrame) -> DataFrame:
    """Return the valid frames as readings, with their source ``line_id`` and ``log_file``."""
    return parsed.filter(is_valid()).selectExpr("line_id", "log_file", *READING_COLUMNS)


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, with their source ``line_id`` and ``log_file`` and the rejection ``reason``."""
    return parsed.filter(is_rejected()).select(
        "line_id", "log_file", "line", F.col("outcome").alias("reason")
    )


def summarize_log_quality(parsed: DataFrame) -> DataFrame:
    """Return data quality metrics per log file: line counts by outcome, undated frames and the success rate."""
    outcomes = (VALID, BLANK, BAD_JSON, BAD_SHAPE, BAD_VALUE)
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes
    ]
    return (
        parsed.groupBy("log_file")
        .agg(
            F.count("*").alias("total_lines"),
            *outcome_counts,
            F.count_if(is_valid() & (F.col("time") == EPOCH)).alias("undated"),
        )
        .withColumn("success_rate", percentage(F.col(VALID), F.col("total_lines")))
    )


def _event_time(require_time: bool) -> Column:
    """Parse the event time from ``_date``, or from ``_timestamp`` (epoch milliseconds) if it is missing, null or empty."""
    date_json = F.col("_date")
    epoch_millis = F.col("_timestamp")
    epoch_micros = F.round(epoch_millis.try_cast("decimal(30,9)") * 1000).try_cast(
        "bigint"
    )
    unquoted_date = F.when(
        date_json.startswith('"'), date_json.substr(F.lit(2), F.length(date_json) - 2)
    )
    return (
        F.when(~date_json.isin("null", '""'), parse_instant(unquoted_date))
        .when(epoch_millis.isNotNull(), F.timestamp_micros(epoch_micros))
        .otherwise(None if require_time else EPOCH)
    )
