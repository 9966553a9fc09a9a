"""Streaming jobs that keep the readings, hourly rollup and latest-reading tables up to date as files arrive.

These jobs are stateless. Rollup hours are recomputed from the stored readings, so streams, imports and
backfills can all update the same rollup that reports read, and reprocessing a micro-batch is idempotent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motelake.functions.clock import HOUR, arrived_within, time_bucket
from motelake.ingest.arrivals import filter_pending_backfill, load_arrivals
from motelake.ingest.importer import import_lines
from motelake.rollups.hourly import REFRESH_START_OFFSET, update_open_hours
from motelake.rollups.latest import latest_table, upsert_latest
from motelake.schema import LATEST_COLUMNS
from motelake.store import Mark, SensorStore
from motelake.streaming.sinks import start_sink


def start_import(
    lines: DataFrame,
    store: SensorStore,
    checkpoint_dir: str,
    interval: str | None = None,
    update_rollup: bool = False,
) -> StreamingQuery:
    """Import a stream of log rows or log files. Each line is loaded or quarantined exactly once.

    With ``update_rollup``, every micro-batch also recomputes the rollup hours that it has rows for.
    """

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        import_lines(
            batch,
            store,
            update_rollup=update_rollup,
            roll_up=update_open_hours,
            mark=mark,
        )

    return start_sink(lines, process_batch, checkpoint_dir, interval)


def start_arrivals(
    arrivals: DataFrame,
    store: SensorStore,
    checkpoint_dir: str,
    interval: str | None = None,
    lateness: timedelta = REFRESH_START_OFFSET,
) -> StreamingQuery:
    """Store every arrival exactly once, and roll up those that arrive within ``lateness`` of their hour's start.

    This limits each micro-batch's work to the few open hours. Late rows stay in the readings table until
    :func:`motelake.ingest.arrivals.backfill_arrivals` rolls them up. Lateness is based on each row's own
    ``arrived_at``, so the result does not depend on micro-batch boundaries.
    """
    is_on_time = arrived_within(lateness, time_bucket(HOUR))

    def process_batch(batch: DataFrame, _: Mark) -> None:
        load_arrivals(store, batch)
        update_open_hours(
            store,
            batch.filter(is_on_time),
            lambda: filter_pending_backfill(store, batch.filter(~is_on_time)),
        )

    return start_sink(arrivals, process_batch, checkpoint_dir, interval)


def start_latest_readings(
    readings: DataFrame,
    store: SensorStore,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each device's latest reading into the latest-reading table, regardless of arrival order."""
    table = latest_table(store)
    projected = readings.select(*LATEST_COLUMNS)
    return start_sink(
        projected,
        lambda batch, _: upsert_latest(table, batch),
        checkpoint_dir,
        interval,
    )
