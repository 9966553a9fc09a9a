"""The command line: one subcommand per job that a scheduler or an operator starts."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from motelake.ingest.arrivals import backfill_arrivals
from motelake.ingest.importer import (
    DEFAULT_BATCH_SIZE,
    ImportStopped,
    import_log,
    merge_lines,
)
from motelake.ingest.radio import import_radio_records, read_radio_log
from motelake.maintenance import backup, compaction, retention, storage
from motelake.plans import dashboard, exports, recovery, reports, upkeep, views
from motelake.rollups import hourly
from motelake.schema import ARRIVAL_SCHEMA
from motelake.session import get_session
from motelake.sources.logs import read_log
from motelake.store import Mark, SensorStore
from motelake.streaming.loading import start_arrivals, start_import
from motelake.streaming.sources import read_arrival_stream, read_log_file_stream

Command = Callable[[SparkSession, Namespace], object]

_EXPORTERS = {
    "readings": exports.export_readings_csv,
    "daily": exports.export_daily_csv,
    "map": exports.export_gateway_map,
}
# Failures that the operator can act on without a stack trace.
_HANDLED_EXCEPTIONS = (
    AnalysisException,
    FileNotFoundError,
    ValueError,
    backup.BackupMismatch,
    backup.RestoreNotConfirmed,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("motelake").setLevel(
        logging.INFO if args.verbose else logging.NOTSET
    )
    try:
        _show_result(args.command(spark or get_session(), args), args.rows)
    except ImportStopped as failure:
        _show_result(failure.report.files.orderBy("log_file"), args.rows)
        print(f"error: {failure}", file=sys.stderr)
        return 1
    except _HANDLED_EXCEPTIONS as failure:
        print(f"error: {failure}", file=sys.stderr)
        return 1
    return 0


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the store, or whatever is missing of it."""
    SensorStore.create(spark, args.store, args.track_origin)


def _import(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Import JSON-lines uplink logs."""
    report = import_log(
        args.log,
        SensorStore(spark, args.store),
        stop_on_error=args.stop_on_error,
        batch_size=args.batch_size,
        require_time=args.require_time,
        update_rollup=args.update_rollup,
        mark=args.load_id,
    )
    return (
        [report.summary(), report.devices()] if args.statistics else [report.counters()]
    )


def _merge(spark: SparkSession, args: Namespace) -> str:
    """Import only those frames of a log that the store lacks."""
    return f"{merge_lines(read_log(spark, args.log), SensorStore(spark, args.store)).count()} frames added"


def _import_radio(spark: SparkSession, args: Namespace) -> None:
    """Import the flat records of radio link trials."""
    import_radio_records(
        read_radio_log(spark, args.log), SensorStore(spark, args.store), args.load_id
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Import log files as they land in a folder, and keep the rollup current."""
    stream = read_log_file_stream(spark, args.folder)
    store = SensorStore(spark, args.store)
    start_import(
        stream, store, args.checkpoint, args.every, args.update_rollup
    ).awaitTermination()


def _follow_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Load Parquet deliveries of arrivals as they land in a folder, and keep the rollup's open hours current."""
    stream = read_arrival_stream(spark, args.folder)
    start_arrivals(
        stream, SensorStore(spark, args.store), args.checkpoint, args.every
    ).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Take the arrivals that came too late into the rollup."""
    backfill_arrivals(SensorStore(spark, args.store))


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each device's current state, after importing a log if one is given."""
    store = SensorStore(spark, args.store)
    if args.log is None:
        return dashboard.device_dashboard(store)
    return dashboard.log_to_dashboard(args.log, store, args.load_id)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named report."""
    return reports.run_report(SensorStore(spark, args.store), args.name, args.as_of)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a Spark SQL statement over the tables and views, and show its result or write it as CSV."""
    store = SensorStore(spark, args.store)
    ranges = views.time_range_for_all_tables(store, args.start, args.end)
    if args.csv is None:
        return views.run_sql(store, args.statement, ranges)
    exports.export_sql_csv(store, args.statement, args.csv, ranges)
    return None


def _save_view(spark: SparkSession, args: Namespace) -> None:
    """Keep a SELECT under a name, after checking that it works and breaks no other view."""
    views.save_view(SensorStore(spark, args.store), args.name, args.statement)


def _drop_view(spark: SparkSession, args: Namespace) -> None:
    """Forget a saved view."""
    SensorStore(spark, args.store).drop_view(args.name)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export readings or daily means as CSV, or the gateway map as GeoJSON."""
    _EXPORTERS[args.what](
        SensorStore(spark, args.store).readings.scan(args.start, args.end), args.target
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the recent hours of the rollup."""
    start_offset = None if args.all else args.from_hours
    hourly.refresh_hourly(
        SensorStore(spark, args.store), args.as_of, start_offset, args.to_hours
    )


def _check_rollup(spark: SparkSession, args: Namespace) -> list:
    """List the rollup's missing, stale and frozen buckets."""
    store = SensorStore(spark, args.store)
    if args.repair:
        hourly.repair_rollup(store)
    check = hourly.check_rollup(store)
    return [
        f"The rollup runs from {check.first_hour} to {check.last_hour}.",
        check.differences,
    ]


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact old days and show what that has saved."""
    store = SensorStore(spark, args.store)
    compaction.compact_old_days(store, args.as_of, args.days)
    return storage.compression_report(store)


def _retain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop expired days and show them."""
    return retention.apply_retention(
        SensorStore(spark, args.store), args.as_of, args.days
    ).filter("dropped")


def _storage(spark: SparkSession, args: Namespace) -> list:
    """Show the tables, their sizes, and how much of that can be reclaimed."""
    store = SensorStore(spark, args.store)
    if args.reclaimable:
        return storage.list_reclaimable_paths(store)
    return [
        storage.storage_report(store),
        storage.table_report(store),
        storage.space_report(store),
    ]


def _backup(spark: SparkSession, args: Namespace) -> list:
    """Make a full backup."""
    made = backup.backup_store(SensorStore(spark, args.store), args.backups)
    return [made.path, made.summary()]


def _backups(spark: SparkSession, args: Namespace) -> list[str]:
    """List the finished backups."""
    if args.older_than_days is None:
        return backup.list_backups(spark, args.backups)
    return backup.list_expired_backups(
        spark, args.backups, args.as_of, args.older_than_days
    )


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a backup and show the days on which the store differs from it."""
    return backup.verify_backup(
        backup.Backup(spark, args.backup), SensorStore(spark, args.store)
    ).filter("NOT matches")


def _restore(spark: SparkSession, args: Namespace) -> backup.RestoreReport:
    """Replace the store's content by a backup."""
    return backup.restore_store(spark, args.backup, args.store, args.confirm)


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore a backup, then load the arrivals that it lacks from a folder of deliveries."""
    arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(args.arrivals)
    return recovery.restore_and_catch_up(
        args.backup, args.store, arrivals, args.confirm
    )


def _upkeep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one maintenance cycle."""
    store = SensorStore(spark, args.store)
    return upkeep.run_maintenance(
        store,
        args.as_of,
        backfill=True,
        backup_root=args.backups,
        backup_every=args.backup_days,
        keep=args.keep_days,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="motelake", description="Jobs on a store of sensor readings."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    parser.add_argument("--verbose", action="store_true", help="log what the jobs do")
    parser.add_argument("store", help="the store's root folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *positional: str, timed: bool = False, loads: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.strip("_").replace("_", "-"), help=command.__doc__
        )
        sub.set_defaults(command=command)
        for name in positional:
            sub.add_argument(name)
        if timed:
            sub.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                help="the time to run at; UTC, default now",
            )
        if loads:
            sub.add_argument(
                "--load-id",
                type=_load_mark,
                help="a name under which this load is stored only once",
            )
        return sub

    add(_init).add_argument(
        "--track-origin", action="store_true", help="keep each reading's file and line"
    )
    sub = add(_import, "log", loads=True)
    sub.add_argument(
        "--stop-on-error",
        action="store_true",
        help="stop each file at its first invalid line",
    )
    sub.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="frames per batch when stopping",
    )
    sub.add_argument(
        "--require-time", action="store_true", help="refuse frames that have no time"
    )
    sub.add_argument(
        "--update-rollup", action="store_true", help="recompute the hours that get rows"
    )
    sub.add_argument(
        "--statistics",
        action="store_true",
        help="also scan the table for its new statistics",
    )
    add(_merge, "log")
    add(_import_radio, "log", loads=True)
    for follower in (_follow_arrivals, _follow):
        sub = add(follower, "folder", "checkpoint")
        sub.add_argument("--every", help="such as '1 minute'; default: once")
    sub.add_argument(
        "--update-rollup", action=argparse.BooleanOptionalAction, default=True
    )
    add(_backfill)
    add(_dashboard, loads=True).add_argument("log", nargs="?")
    add(_report, timed=True).add_argument(
        "name", choices=reports.REPORTS, metavar="name", help="%(choices)s"
    )
    sql = add(_sql, "statement")
    sql.add_argument("--csv", help="write the whole result into this new folder")
    add(_save_view, "name", "statement")
    add(_drop_view, "name")
    export = add(_export)
    export.add_argument("what", choices=_EXPORTERS)
    export.add_argument("target", help="a folder that does not exist yet")
    for sub in (sql, export):
        sub.add_argument(
            "--start", type=datetime.fromisoformat, help="leave earlier rows unread"
        )
        sub.add_argument(
            "--end",
            type=datetime.fromisoformat,
            help="leave rows from this time on unread",
        )
    sub = add(_refresh, timed=True)
    sub.add_argument(
        "--from-hours",
        type=_hours,
        default=hourly.REFRESH_START_OFFSET,
        help="start this long ago",
    )
    sub.add_argument(
        "--to-hours",
        type=_hours,
        default=hourly.REFRESH_END_OFFSET,
        help="end this long ago",
    )
    sub.add_argument("--all", action="store_true", help="start at the oldest reading")
    add(_check_rollup).add_argument(
        "--repair", action="store_true", help="recompute their hours first"
    )
    add(_compact, timed=True).add_argument(
        "--days", type=_days, default=compaction.COMPACT_AFTER, help="minimum age"
    )
    add(_retain, timed=True).add_argument(
        "--days", type=_days, default=retention.DEFAULT_RETENTION, help="maximum age"
    )
    add(_storage).add_argument(
        "--reclaimable", action="store_true", help="list the unused paths instead"
    )
    add(_backup, "backups")
    sub = add(_backups, "backups", timed=True)
    sub.add_argument(
        "--older-than-days", type=_days, help="only those that can go; never the newest"
    )
    add(_verify, "backup")
    for sub in (add(_restore, "backup"), add(_recover, "backup", "arrivals")):
        sub.add_argument(
            "--confirm", action="store_true", help="yes, replace everything"
        )
    sub = add(_upkeep, timed=True)
    sub.add_argument("--backups", help="also back up into this folder")
    sub.add_argument(
        "--backup-days",
        type=_days,
        default=upkeep.BACKUP_INTERVAL,
        help="days between backups",
    )
    sub.add_argument("--keep-days", type=_days, help="also drop days older than this")
    return parser


def _show_result(result: object, rows: int) -> None:
    for part in result if isinstance(result, list) else [result]:
        if isinstance(part, DataFrame):
            part.show(rows, truncate=False)
        elif part is not None:
            print(part)


def _load_mark(name: str) -> Mark:
    return Mark(f"load-{name}")


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))
