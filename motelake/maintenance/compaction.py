"""Merge small files, and compact old daily partitions into compressed files clustered by device."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from motelake.functions.clock import as_utc
from motelake.operators.joins import sized_lookup
from motelake.operators.layout import empty_frame
from motelake.schema import BIGINT, STRING, make_schema
from motelake.store import DAY_COLUMN, SensorStore, Table
from motelake.store.listings import DEFAULT_BUCKET, ManifestEntry
from motelake.store.table import WRITE_COLUMN

COMPACT_AFTER = timedelta(days=7)

_KIND = "compacted"
_MERGED_KIND = "merged"
# Target on-disk bytes per device bucket. Once decompressed for the shuffle, this is about the right size for one task.
_GROUP_BYTES = 16 * 1024 * 1024
# A day's incremental compactions of late-arriving rows are merged into one when they would exceed this number.
_MAX_ADDITIONS = 16
_LOG_SCHEMA = make_schema(
    day=DateType(), compaction=STRING, before_bytes=BIGINT, after_bytes=BIGINT
)


def compact_old_days(
    store: SensorStore,
    as_of: datetime | None = None,
    older_than: timedelta = COMPACT_AFTER,
) -> list[date]:
    """Compact the days that ended at least ``older_than`` before ``as_of``, and return the days rewritten.

    The data is unchanged. Late-arriving readings are compacted incrementally into separate files, so the files from
    a day's first compaction are never rewritten.
    """
    table = store.readings
    cutoff = (as_utc(as_of) - older_than).date()
    pending = [
        folder
        for day_folders in _group_by_day(
            table.folders(lambda day: day < cutoff)
        ).values()
        for folder in _select_pending_folders(day_folders)
    ]
    if not pending:
        return []

    before_sizes = sized_lookup(
        table.file_sizes(pending)
        .groupBy(DAY_COLUMN)
        .agg(F.sum("length").alias("before_bytes"))
    )
    new_folders = table.write(
        table.read(pending),
        _KIND,
        lambda rows: _repartition_by_device(rows, before_sizes),
        compression="zstd",
    )
    _log_sizes(table, new_folders, before_sizes)
    table.publish(new_folders, pending)
    return sorted({folder.day for folder in pending})


def get_uncompacted_sizes(store: SensorStore) -> dict[str, int]:
    """Map each ISO date with compacted files to their pre-compaction bytes, the only compaction state a backup needs."""
    folders = list(filter(_is_compacted, store.readings.folders()))
    sizes = _read_logged_sizes(store.readings, folders).select(
        F.col(DAY_COLUMN).cast("string"), "before_bytes"
    )
    return dict(sizes.collect()) if folders else {}


def write_compacted(
    table: Table, rows: DataFrame, before_bytes: Mapping[str, int]
) -> list[ManifestEntry]:
    """Write compacted days from a backup, in which the rows are already clustered by device."""
    new_folders = table.write(rows, _KIND, _sort_newest_first, compression="zstd")
    before_sizes = table.spark.createDataFrame(
        list(before_bytes.items()), f"{DAY_COLUMN} string, before_bytes bigint"
    )
    _log_sizes(
        table,
        new_folders,
        before_sizes.withColumn(DAY_COLUMN, F.col(DAY_COLUMN).cast("date")),
    )
    return new_folders


def merge_small_files(table: Table, at_least: int = 50) -> int:
    """Merge the appended folders of each day with ``at_least`` or more, and return the number of folders merged.

    A streaming job adds one folder per micro-batch. Merged output is never merged again, so this function
    rewrites each row at most once.
    """
    unbucketed = (
        folder for folder in table.folders() if folder.section == DEFAULT_BUCKET
    )
    appends = [
        folder
        for folder in unbucketed
        if not folder.write.startswith((_KIND, _MERGED_KIND))
    ]
    appends_per_day = Counter(folder.day for folder in appends)
    to_merge = [folder for folder in appends if appends_per_day[folder.day] >= at_least]
    if to_merge:
        table.publish(table.write(table.read(to_merge), _MERGED_KIND), to_merge)
    return len(to_merge)


def compacted_days(store: SensorStore) -> list[date]:
    """Return the days that are fully compacted."""
    return sorted(
        day
        for day, folders in _group_by_day(store.readings.folders()).items()
        if all(map(_is_compacted, folders))
    )


def get_compaction_sizes(store: SensorStore) -> DataFrame:
    """Return ``before_bytes`` and ``after_bytes`` for each fully compacted day, from the compaction log."""
    days = set(compacted_days(store))
    return _read_logged_sizes(
        store.readings, store.readings.folders(lambda day: day in days)
    )


def compaction_log_path(table: Table) -> str:
    """Return the path of the log that records a table's compaction sizes."""
    return f"{table.path}/compactions"


def _select_pending_folders(day: list[ManifestEntry]) -> list[ManifestEntry]:
    """Select the folders to compact from one day's folders, which must be ordered oldest first."""
    increments = list(filter(_is_compacted, day))[1:]
    uncompacted = [folder for folder in day if not _is_compacted(folder)]
    return (
        uncompacted + increments
        if uncompacted and len(increments) >= _MAX_ADDITIONS
        else uncompacted
    )


def _log_sizes(
    table: Table, new_folders: list[ManifestEntry], before_sizes: DataFrame
) -> None:
    """Log compaction sizes ahead of the commit. An entry counts only while the table references its write for that day."""
    after_sizes = (
        table.file_sizes(new_folders)
        .groupBy(DAY_COLUMN, WRITE_COLUMN)
        .agg(F.sum("length").alias("after_bytes"))
    )
    entries = after_sizes.join(before_sizes, DAY_COLUMN).withColumnsRenamed(
        {DAY_COLUMN: "day", WRITE_COLUMN: "compaction"}
    )
    Table.create(table.spark, compaction_log_path(table), _LOG_SCHEMA).append(entries)


def _read_logged_sizes(table: Table, folders: list[ManifestEntry]) -> DataFrame:
    if not Table.exists(table.spark, compaction_log_path(table)):
        log_df = empty_frame(table.spark, _LOG_SCHEMA)
    else:
        log_df = Table(table.spark, compaction_log_path(table)).read()
    return (
        log_df.withColumnsRenamed({"day": DAY_COLUMN, "compaction": WRITE_COLUMN})
        .join(table.file_sizes(folders), [DAY_COLUMN, WRITE_COLUMN], "left_semi")
        .groupBy(DAY_COLUMN)
        .agg(
            *(F.sum(column).alias(column) for column in ("before_bytes", "after_bytes"))
        )
    )


def _repartition_by_device(rows: DataFrame, day_sizes: DataFrame) -> DataFrame:
    """Hash each day's devices into a number of buckets proportional to its size, and sort each device newest first.

    Unlike range partitioning, this needs no sampling scan, and Spark splits a bucket skewed by a high-volume device.
    """
    bucket = F.pmod(
        F.xxhash64("device_name"), F.ceil(F.col("before_bytes") / _GROUP_BYTES)
    )
    return _sort_newest_first(
        rows.join(day_sizes, DAY_COLUMN, "left")
        .withColumn("device_group", bucket)
        .hint("rebalance", DAY_COLUMN, "device_group")
        .drop("before_bytes", "device_group")
    )


def _sort_newest_first(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(DAY_COLUMN, "device_name", F.desc("time"))


def _is_compacted(folder: ManifestEntry) -> bool:
    return folder.write.startswith(_KIND)


def _group_by_day(folders: list[ManifestEntry]) -> dict[date, list[ManifestEntry]]:
    grouped = defaultdict(list)
    for folder in folders:
        grouped[folder.day].append(folder)
    return grouped
