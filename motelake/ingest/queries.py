"""Import jobs that run over a dataset directory. Each uses a temporary store and leaves the directory unchanged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motelake.ingest import frames, importer, radio, receptions, repeats
from motelake.sources.csv_files import write_job_report
from motelake.sources.dataset import (
    radio_records,
    sensor_data,
    uplink_log,
    write_uplink_log_files,
)
from motelake.store import scratch_store

logger = logging.getLogger(__name__)


def import_uplink_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the log's text files into an empty store and return the readings table."""
    store = scratch_store(spark)
    write_job_report(
        importer.import_log(write_uplink_log_files(spark, data_dir), store).counters(),
        "import_counters",
    )
    return store.readings.read()


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to the existing readings and return the import counters and table statistics."""
    store = scratch_store(spark, sensor_data(spark, data_dir))
    report = importer.import_lines(uplink_log(spark, data_dir), store)
    write_job_report(report.devices(), "records_per_device")
    return report.summary()


def import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the log and return the quarantined lines with their rejection reasons."""
    store = scratch_store(spark)
    importer.import_lines(uplink_log(spark, data_dir), store)
    return importer.get_quarantine_table(store).read()


def import_stop_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the log with ``stop_on_error`` and return the status of each log file."""
    try:
        report = importer.import_lines(
            uplink_log(spark, data_dir), scratch_store(spark), stop_on_error=True
        )
    except importer.ImportStopped as exc:
        logger.warning("%s", exc)
        report = exc.report
    return report.files.select(
        "log_file",
        "status",
        "first_bad_line_id",
        F.col("imported").alias("rows_loaded"),
    )


def import_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the existing readings and return the newly inserted frames."""
    store = scratch_store(spark, sensor_data(spark, data_dir))
    return importer.merge_lines(uplink_log(spark, data_dir), store).select(
        "line_id",
        "time",
        "device_name",
        "dev_eui",
        "dev_place",
        "frame_counter",
        "gateway_id",
        "rssi",
        "temperature",
        "humidity",
        "vdd",
    )


def import_radio_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the radio records into an empty store and return the populated columns of the readings table."""
    store = scratch_store(spark)
    radio.import_radio_records(radio_records(spark, data_dir), store)
    return store.readings.read().select(
        "time",
        "device_name",
        "rssi",
        "lora_snr",
        "frequency",
        "frame_counter",
        "vdd",
        "raw_object",
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import and return each log file's line counts by outcome."""
    return frames.summarize_log_quality(
        frames.parse_frames(uplink_log(spark, data_dir))
    )


def gateway_reception_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-gateway statistics over all receptions in the log."""
    return receptions.gateway_reception_stats(uplink_log(spark, data_dir))


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and return its deduplicated readings, one per transmission."""
    clean_table = repeats.write_clean_table(
        scratch_store(spark), sensor_data(spark, data_dir)
    )
    return clean_table.read().select(*repeats.TRANSMISSION_COLUMNS, "copies")
