"""Streaming file sources that read landing directories with explicit schemas.

``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size after a long pause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motelake.schema import ARRIVAL_SCHEMA, LOG_LINE_SCHEMA
from motelake.session import configure_session
from motelake.sources.logs import with_file_splits


def read_arrival_stream(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Stream Parquet files of readings with ``arrival_id`` and ``arrived_at``. Files must land in arrival order."""
    return (
        configure_session(spark)
        .readStream.schema(ARRIVAL_SCHEMA)
        .options(**options)
        .parquet(input_dir)
    )


def read_log_row_stream(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Stream Parquet files of log lines that already have ``line_id`` and ``log_file`` columns."""
    return (
        configure_session(spark)
        .readStream.schema(LOG_LINE_SCHEMA)
        .options(**options)
        .parquet(input_dir)
    )


def read_log_file_stream(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Stream text log files. Each file must be complete before it is moved into ``input_dir``."""
    return with_file_splits(
        configure_session(spark).readStream.options(**options).text(input_dir)
    )
