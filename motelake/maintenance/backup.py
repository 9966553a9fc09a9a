"""Create, validate, compare and restore full backups of a store.

A backup is a directory with one compressed Parquet copy per table and a ``manifest.json``. The manifest is
written last, so a directory without one is an incomplete backup and is never used.
"""

from __future__ import annotations

import json
import logging
import platform
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

import motelake
from motelake.functions.clock import SECOND, as_utc, is_date_in
from motelake.maintenance.compaction import get_uncompacted_sizes, write_compacted
from motelake.schema import concat_schemas, make_schema
from motelake.session import (
    checkpoint,
    configure_session,
    clone_session,
    run_concurrently,
)
from motelake.sources import files
from motelake.store import DAY_COLUMN, SensorStore, Table
from motelake.store.listings import ManifestEntry, Manifest
from motelake.store.sensor_store import HOURLY_TABLE, READINGS_TABLE

logger = logging.getLogger(__name__)

KEEP_BACKUPS_FOR = timedelta(days=7)

_MANIFEST = "manifest.json"
# Input split size for one restore task. The task sorts its rows, which are about 15 times larger in memory.
_PIECE_BYTES = 16 * 1024 * 1024
_SUMMARY_SCHEMA = """tables array<struct<
    table_name: string, row_count: bigint, first_date: date, last_date: date, devices: bigint, backup_bytes: bigint
>>"""


class BackupMismatch(RuntimeError):
    """Raised when a backup's contents do not match its manifest or source table."""


class RestoreNotConfirmed(RuntimeError):
    """Raised when a restore, which overwrites the entire store, is requested without confirmation."""


@dataclass(frozen=True)
class RestoreReport:
    """Summary statistics of the store after a restore."""

    records: int
    first_date: date | None
    last_date: date | None
    devices: int
    tables: int


class Backup:
    """A completed backup. Opening a missing or incomplete one raises ``FileNotFoundError``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        if not files.exists(spark, f"{self.path}/{_MANIFEST}"):
            raise FileNotFoundError(f"There is no finished backup at {path}.")
        self.manifest = json.loads(files.read_text(spark, f"{self.path}/{_MANIFEST}"))
        self.tables = {entry["table_name"]: entry for entry in self.manifest["tables"]}

    def summary(self) -> DataFrame:
        """Return the statistics recorded in the manifest, one row per table."""
        manifest_df = self.spark.read.schema(_SUMMARY_SCHEMA).json(
            f"{self.path}/{_MANIFEST}", multiLine=True
        )
        return manifest_df.select(F.inline("tables"))

    def schema(self, name: str) -> StructType:
        """Return a table's schema at the time of the backup."""
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the backup, including its ``chunk_date`` column."""
        return _read_table_copy(self.spark, f"{self.path}/{name}", self.schema(name))

    def check(self) -> dict[str, DataFrame]:
        """Scan every table and raise unless its row count, date range, device count and checksum match the manifest.

        Returns each table's checksums, so that a later comparison need not scan it again.
        """
        digests = run_concurrently(
            self.spark, *(partial(self._checked_digest, name) for name in self.tables)
        )
        return dict(zip(self.tables, digests))

    def _checked_digest(self, name: str) -> DataFrame:
        digest = checkpoint(_compute_checksums(self.read(name)))
        actual = _summarise_checksums(digest)
        expected = {metric: self.tables[name][metric] for metric in actual}
        if actual != expected:
            raise BackupMismatch(
                f"{self.path}/{name} holds {actual}, but its manifest says {expected}."
            )
        return digest


def backup_store(
    store: SensorStore, backup_root: str, taken_at: datetime | None = None
) -> Backup:
    """Copy all tables and saved views into a new directory under ``backup_root``, timestamped with ``taken_at``."""
    spark, taken_at = store.spark, as_utc(taken_at)
    path = f"{backup_root}/{_backup_name_prefix(taken_at)}{uuid.uuid4().hex[:8]}"
    tables = store.tables()
    # A load writes its records, then readings, then the rollup. Snapshot in reverse order to keep them consistent.
    snapshots = {
        name: tables[name].listing()
        for name in dict.fromkeys([HOURLY_TABLE, READINGS_TABLE, *tables])
    }
    copy_jobs = [
        partial(_copy_table, name, table, snapshots[name], f"{path}/{name}")
        for name, table in tables.items()
    ]
    manifest = {
        "taken_at": taken_at.isoformat(),
        "store": store.root,
        "software": {
            "motelake": motelake.__version__,
            "spark": spark.version,
            "python": platform.python_version(),
        },
        "views": store.saved_views(),
        "compacted_days": get_uncompacted_sizes(store),
        "tables": run_concurrently(spark, *copy_jobs),
    }
    files.create_text(spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=2))
    logger.info("Backed up %s to %s", store.root, path)
    return Backup(spark, path)


def list_backups(
    spark: SparkSession, backup_root: str, after: datetime | None = None
) -> list[str]:
    """List the paths of completed backups, oldest first. With ``after``, list only those taken in a later second."""
    min_name = "" if after is None else _backup_name_prefix(as_utc(after) + SECOND)
    names = (
        name
        for name in files.list_names(spark, backup_root)
        if name.startswith("backup_") and name >= min_name
    )
    return [
        f"{backup_root}/{name}"
        for name in names
        if files.exists(spark, f"{backup_root}/{name}/{_MANIFEST}")
    ]


def list_expired_backups(
    spark: SparkSession,
    backup_root: str,
    as_of: datetime | None = None,
    keep: timedelta = KEEP_BACKUPS_FOR,
) -> list[str]:
    """List completed backups older than ``keep``, for an external tool to delete. The latest is always excluded."""
    cutoff_path = f"{backup_root}/{_backup_name_prefix(as_utc(as_of) - keep)}"
    return [
        path for path in list_backups(spark, backup_root)[:-1] if path < cutoff_path
    ]


def restore_store(
    spark: SparkSession, backup_path: str, store_root: str, confirm: bool = False
) -> RestoreReport:
    """Create or overwrite the store at ``store_root`` so that it matches the backup exactly.

    The backup is validated first, and all tables are written before any is committed. Tables missing from the backup
    are truncated, and views missing from it are dropped. Compacted days are restored compacted, including any
    late-arriving rows. Load watermarks are rolled back too, so data loaded since the backup can be loaded again.
    """
    backup = Backup(spark, backup_path)
    if confirm is not True:
        raise RestoreNotConfirmed(
            f"Restoring would replace everything in {store_root}; confirm to go ahead."
        )
    backup.check()

    tables = {
        name: _get_or_create_table(backup, name, store_root) for name in backup.tables
    }
    split_backup = Backup(
        clone_session(spark, {"spark.sql.files.maxPartitionBytes": str(_PIECE_BYTES)}),
        backup_path,
    )
    write_jobs = [
        partial(_restore_table_files, split_backup, name, table)
        for name, table in tables.items()
    ]
    entries_by_table = dict(zip(tables, run_concurrently(spark, *write_jobs)))
    store = SensorStore(spark, store_root)
    for name, table in store.tables().items():
        table.reset(
            entries_by_table.get(name, []),
            backup.tables[name]["marks"] if name in entries_by_table else {},
        )
    store.reset_views(backup.manifest["views"])

    stats_df = store.readings.read(with_day=True).agg(
        F.count("*"),
        F.min(DAY_COLUMN),
        F.max(DAY_COLUMN),
        F.count_distinct("device_name"),
    )
    report = RestoreReport(*stats_df.first(), tables=len(entries_by_table))
    logger.info("Restored %s from %s: %s", store_root, backup_path, report)
    return report


def verify_backup(backup: Backup, store: SensorStore) -> DataFrame:
    """Validate a backup, then report per day how many readings a restore would recover or lose.

    Identical rows are matched one to one. Each day is first aggregated to a row count and a checksum, so only days
    that exist on both sides and differ are compared row by row, using a 128-bit hash per row.
    """
    backup_df = backup.read(READINGS_TABLE)
    live_df = store.readings.read(with_day=True)

    def union_sides(backup_side: DataFrame, live_side: DataFrame) -> DataFrame:
        return backup_side.withColumn("side", F.lit(1)).unionByName(
            live_side.withColumn("side", F.lit(-1))
        )

    side, count_diff = F.col("side"), F.col("surplus")
    daily_df = checkpoint(
        union_sides(backup.check()[READINGS_TABLE], _compute_checksums(live_df))
        .groupBy(DAY_COLUMN)
        .agg(
            F.sum(F.when(side > 0, F.col("rows")).otherwise(0)).alias("backup_rows"),
            F.sum(F.when(side < 0, F.col("rows")).otherwise(0)).alias("live_rows"),
            (
                (F.sum(side * F.col("rows")) != 0)
                | (F.sum(side * F.col("checksum")) != 0)
            ).alias("differs"),
        )
    )
    on_both_sides = (F.col("backup_rows") > 0) & (F.col("live_rows") > 0)
    mismatched_days = [
        row[0]
        for row in daily_df.filter(on_both_sides & F.col("differs"))
        .select(DAY_COLUMN)
        .collect()
    ]
    unmatched_df = (
        union_sides(backup_df, live_df)
        .filter(is_date_in(DAY_COLUMN, mismatched_days))
        .groupBy(
            DAY_COLUMN, *(F.expr(_row_hash_sql(backup_df, seed)) for seed in range(2))
        )
        .agg(F.sum(side).alias("surplus"))
        .groupBy(DAY_COLUMN)
        .agg(F.sum(F.greatest(count_diff, F.lit(0))).alias("unpaired"))
    )
    only_in_backup = F.coalesce(
        "unpaired", F.when(on_both_sides, 0).otherwise(F.col("backup_rows"))
    )
    only_in_live = only_in_backup + F.col("live_rows") - F.col("backup_rows")
    return daily_df.join(unmatched_df, DAY_COLUMN, "left").select(
        DAY_COLUMN,
        "backup_rows",
        "live_rows",
        only_in_backup.alias("only_in_backup"),
        only_in_live.alias("only_in_live"),
        ((only_in_backup == 0) & (only_in_live == 0)).alias("matches"),
    )


def _backup_name_prefix(taken_at: datetime) -> str:
    return f"backup_{taken_at:%Y%m%d_%H%M%S}_"


def _get_or_create_table(backup: Backup, name: str, store_root: str) -> Table:
    """Return the store's table, creating it with the backup's schema and partitioning if it does not exist."""
    entry = backup.tables[name]
    partitioning = entry["time_column"], entry.get("section_by", "")
    return Table.create(
        backup.spark, f"{store_root}/{name}", backup.schema(name), *partitioning
    )


def _restore_table_files(
    backup: Backup, name: str, table: Table
) -> list[ManifestEntry]:
    """Write a table's files by day. No shuffle is needed because the backup keeps each source file's rows together."""
    rows = backup.read(name)
    uncompacted_sizes = backup.manifest.get("compacted_days")
    write_uncompacted = partial(table.write, arrange=lambda df: df)
    if name != READINGS_TABLE or not uncompacted_sizes:
        return write_uncompacted(rows.drop(DAY_COLUMN))
    was_compacted = is_date_in(DAY_COLUMN, map(date.fromisoformat, uncompacted_sizes))
    compacted_df = rows.filter(was_compacted).drop(DAY_COLUMN)
    uncompacted_df = rows.filter(~was_compacted).drop(DAY_COLUMN)
    return write_compacted(table, compacted_df, uncompacted_sizes) + write_uncompacted(
        uncompacted_df
    )


def _copy_table(name: str, table: Table, listing: Manifest, path: str) -> dict:
    """Copy a table snapshot without a shuffle, verify the copy's row count, and return its backup manifest entry."""
    rows = table.read(listing.folders, with_day=True)
    rows.write.option("parquet.block.size", _PIECE_BYTES // 2).parquet(
        path, compression="zstd"
    )
    files_df = table.spark.read.load(path, format="binaryFile")
    statistics, expected_rows, size_bytes = run_concurrently(
        table.spark,
        lambda: _summarise_checksums(
            _compute_checksums(_read_table_copy(table.spark, path, table.schema))
        ),
        rows.count,
        lambda: files_df.agg(F.sum("length")).first()[0] or 0,
    )
    if statistics["row_count"] != expected_rows:
        raise BackupMismatch(
            f"{path} holds {statistics['row_count']} of {expected_rows} rows."
        )
    return {
        "table_name": name,
        **statistics,
        "backup_bytes": size_bytes,
        "time_column": table.time_column,
        "section_by": table.section_by,
        "marks": listing.marks,
        "schema": table.schema.jsonValue(),
    }


def _read_table_copy(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(
        concat_schemas(schema, make_schema(chunk_date=DateType()))
    ).parquet(path)


def _compute_checksums(rows: DataFrame) -> DataFrame:
    """Return the row count and an order-independent ``checksum`` of all columns, per day and device."""
    device = (
        F.col("device_name")
        if "device_name" in rows.columns
        else F.lit(None).cast("string")
    )
    return rows.groupBy(DAY_COLUMN, device.alias("device_name")).agg(
        F.count("*").alias("rows"),
        F.expr(f"sum(CAST({_row_hash_sql(rows)} AS decimal(27, 0))) AS checksum"),
    )


def _row_hash_sql(rows: DataFrame, seed: int = 0) -> str:
    """Build a SQL expression that hashes a whole row. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in rows.columns)
    return f"xxhash64({seed}, {hash_args})"


def _summarise_checksums(digest: DataFrame) -> dict:
    stats_df = digest.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.min(DAY_COLUMN).cast("string").alias("first_date"),
        F.max(DAY_COLUMN).cast("string").alias("last_date"),
        F.count_distinct("device_name").alias("devices"),
        F.sum("checksum").cast("string").alias("checksum"),
    )
    return stats_df.first().asDict()
