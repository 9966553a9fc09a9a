"""Import uplink logs into a store. Every line is loaded, quarantined or skipped as blank."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motelake.analytics.inventory import device_record_counts, table_overview
from motelake.functions.numbers import percentage
from motelake.ingest.frames import (
    is_rejected,
    is_valid,
    parse_frames,
    select_valid_readings,
    select_rejected_lines,
)
from motelake.operators.joins import null_safe_join, sized_lookup
from motelake.operators.ranking import first_per_key
from motelake.rollups.hourly import backfill_hourly
from motelake.schema import LOG_LINE_SCHEMA, STRING, concat_schemas, make_schema
from motelake.session import checkpoint, run_concurrently, staged
from motelake.sources.logs import assign_line_ids, read_log, with_positions
from motelake.store import Mark, SensorStore, Table

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_lines"
QUARANTINE_SCHEMA = concat_schemas(LOG_LINE_SCHEMA, make_schema(reason=STRING))

# Frames that match on these columns are duplicates: the same transmission, received at the same time.
FRAME_DEDUP_KEYS = ("dev_eui", "frame_counter", "time")

DEFAULT_BATCH_SIZE = 1000
# With stop_on_error, lines are counted in blocks of 2 ** _BLOCK_BITS line IDs.
_BLOCK_BITS = 16


@dataclass(frozen=True)
class ImportReport:
    """The result of an import.

    ``files`` has one row per ``log_file``: ``total_lines``, ``imported``, ``errors``, ``first_bad_line_id``
    and ``status``, which is ``loaded`` or ``stopped``.
    """

    store: SensorStore
    files: DataFrame

    def counters(self) -> DataFrame:
        """Return one row with the total, imported and rejected line counts and the percentage imported."""
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("total_lines", "imported", "errors")
        ]
        return self.files.agg(*totals).withColumn(
            "success_rate", percentage(F.col("imported"), F.col("total_lines"))
        )

    def summary(self) -> DataFrame:
        """Return one row with the counters, followed by the current statistics of the readings table."""
        overview = table_overview(self.store.readings.read())
        counters = self.counters().select(F.struct("*")).scalar()
        return overview.withColumn("counters", counters).select(
            "counters.*", *overview.columns
        )

    def devices(self) -> DataFrame:
        """Return the table's reading counts per device and location, in descending order."""
        return device_record_counts(self.store.readings.read())


class ImportStopped(RuntimeError):
    """Raised when a ``stop_on_error`` import hits an invalid line. ``report`` lists the stopped files and their imported counts."""

    def __init__(self, report: ImportReport, stopped_file_count: int):
        super().__init__(
            f"{stopped_file_count} log file(s) stopped at an invalid line."
        )
        self.report = report


def get_quarantine_table(store: SensorStore) -> Table:
    """Return the table of rejected lines, which are retained for correction and reprocessing."""
    return store.side_table(QUARANTINE_TABLE, QUARANTINE_SCHEMA)


def import_log(path: str, store: SensorStore, **options) -> ImportReport:
    """Import the JSON Lines files at ``path``, which must exist. See :func:`import_lines` for options."""
    return import_lines(read_log(store.spark, path), store, **options)


def import_lines(
    lines: DataFrame,
    store: SensorStore,
    *,
    stop_on_error: bool = False,
    batch_size: int = DEFAULT_BATCH_SIZE,
    require_time: bool = False,
    update_rollup: bool = False,
    roll_up: Callable[[SensorStore, DataFrame], None] = backfill_hourly,
    mark: Mark | None = None,
) -> ImportReport:
    """Append the valid frames in ``lines`` to the readings table and quarantine the invalid ones.

    With ``stop_on_error``, only the full batches of ``batch_size`` frames before a file's first invalid line are
    committed, and :class:`ImportStopped` is raised after all files are processed. With ``update_rollup``,
    ``roll_up`` recomputes the affected hours. Reimporting a log duplicates its rows unless both runs use the same ``mark``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1.")
    with _parse_and_materialize(lines, require_time) as parsed:
        flagged_lines = (
            _with_committed_flag(parsed, batch_size)
            if stop_on_error
            else parsed.withColumn("committed", is_valid())
        )
        readings = select_valid_readings(flagged_lines.filter("committed"))
        is_new_import = not store.readings.listing().has(mark)
        file_stats = checkpoint(
            _summarize_file_outcomes(flagged_lines, is_new_import, stop_on_error)
        )
        run_concurrently(
            store.spark,
            lambda: store.append(readings, mark),
            lambda: get_quarantine_table(store).append(
                select_rejected_lines(parsed), mark
            ),
        )
        if update_rollup:
            roll_up(store, readings)
    report = ImportReport(store, file_stats)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Import into %s: %s", store.root, report.counters().first().asDict()
        )
    if stop_on_error and (
        stopped_file_count := report.files.filter(F.col("status") == "stopped").count()
    ):
        raise ImportStopped(report, stopped_file_count)
    return report


def merge_lines(
    lines: DataFrame, store: SensorStore, require_time: bool = False
) -> DataFrame:
    """Deduplicate the frames, insert those not yet in the table, and return them with their source line and file.

    The deduplication key is device, frame counter and time; the earliest line is kept. The lookup reads only
    those three columns, and only from the date partitions present in the log. The merge is idempotent.
    """
    with _parse_and_materialize(lines, require_time) as parsed:
        readings = select_valid_readings(parsed)
        existing_readings = store.readings.read(
            store.readings.folders_touched_by(readings)
        )
        # A struct key makes the join null-safe and lets the ranking and the join share one shuffle.
        dedup_key = F.struct(*FRAME_DEDUP_KEYS).alias("identity")
        deduplicated = first_per_key(
            readings.select("*", dedup_key),
            ["identity"],
            [F.col("line_id"), F.col("log_file")],
        )
        new_readings = checkpoint(
            deduplicated.join(
                existing_readings.select(dedup_key).distinct(), "identity", "left_anti"
            ).drop("identity")
        )
        store.append(new_readings)
        quarantine_table = get_quarantine_table(store)
        quarantine_table.append(
            null_safe_join(
                select_rejected_lines(parsed),
                quarantine_table.read(),
                LOG_LINE_SCHEMA.names,
                "left_anti",
            )
        )
    return new_readings


@contextmanager
def _parse_and_materialize(lines: DataFrame, require_time: bool) -> Iterator[DataFrame]:
    """Parse the lines once and stage the result in shared storage. Only rejected lines keep their raw text.

    Lines read directly from files are assigned a ``line_id`` after staging.
    """
    has_line_ids = "line_id" in lines.columns
    parsed = parse_frames(
        lines if has_line_ids else with_positions(lines), require_time
    )
    with staged(
        parsed.withColumn("line", F.when(is_rejected(), F.col("line")))
    ) as staged_lines:
        yield staged_lines if has_line_ids else assign_line_ids(staged_lines)


def _summarize_file_outcomes(
    flagged_lines: DataFrame, is_new_import: bool, stop_on_error: bool
) -> DataFrame:
    error_count = F.count_if(is_rejected())
    return flagged_lines.groupBy("log_file").agg(
        F.count("*").alias("total_lines"),
        F.count_if(F.col("committed") & F.lit(is_new_import)).alias("imported"),
        error_count.alias("errors"),
        F.min(F.when(is_rejected(), F.col("line_id"))).alias("first_bad_line_id"),
        F.when(F.lit(stop_on_error) & (error_count > 0), "stopped")
        .otherwise("loaded")
        .alias("status"),
    )


def _with_committed_flag(parsed: DataFrame, batch_size: int) -> DataFrame:
    """Add a ``committed`` flag indicating whether a ``stop_on_error`` import writes the line."""
    cutoffs = sized_lookup(
        _find_last_committed_lines(parsed, batch_size).withColumn(
            "stopped", F.lit(True)
        )
    )
    is_within_cutoff = F.col("stopped").isNull() | (
        F.col("line_id") <= F.col("last_committed")
    )
    return parsed.join(cutoffs, "log_file", "left").withColumn(
        "committed", is_valid() & is_within_cutoff
    )


def _find_last_committed_lines(parsed: DataFrame, batch_size: int) -> DataFrame:
    """For each file with an invalid line, find the line that ends the last full batch before it, if any.

    Running ``row_number`` over a whole file would put it in a single task. Instead, frames are counted per
    block of lines and numbered only in the last blocks before the invalid line.
    """
    block = F.shiftright("line_id", _BLOCK_BITS).alias("block")
    lines = parsed.filter(is_valid() | is_rejected()).select(
        "log_file", "line_id", "outcome", block
    )
    file_window = Window.partitionBy("log_file")
    last_blocks = (
        lines.groupBy("log_file", "block")
        .agg(
            F.count_if(is_valid()).alias("frames"),
            F.min(F.when(is_rejected(), F.col("line_id"))).alias("bad"),
        )
        .withColumn("first_bad", F.min("bad").over(file_window))
        .filter(F.col("block") <= F.shiftright("first_bad", _BLOCK_BITS))
        .withColumn(
            "before",
            F.sum("frames").over(file_window.orderBy("block")) - F.col("frames"),
        )
        .withColumn("before_bad_block", F.max("before").over(file_window))
        .filter(
            F.col("before") + F.col("frames") > F.col("before_bad_block") - batch_size
        )
    )
    row_number_in_file = F.col("before") + F.row_number().over(
        Window.partitionBy("log_file", "block").orderBy("line_id")
    )
    return (
        lines.join(sized_lookup(last_blocks), ["log_file", "block"])
        .filter(F.col("line_id") <= F.col("first_bad"))
        .withColumn("ends_batch", is_valid() & (row_number_in_file % batch_size == 0))
        .groupBy("log_file")
        .agg(
            F.max(F.when(F.col("ends_batch"), F.col("line_id"))).alias("last_committed")
        )
    )
