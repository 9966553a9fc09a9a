"""A Parquet table with atomic, manifest-based commits.

Overwriting a partition in place loses data if the job fails midway. Here every write is an ordinary
``partitionBy`` write to a new directory, and only becomes visible once a small JSON manifest of the
current directories references it::

    <table>/data/write=<kind>-<id>/chunk_date=<day>[/section=<bucket>]/part-*.parquet
    <table>/listings/<version>.json

A failed job therefore leaves the table unchanged and can be retried, and readers never see a partial commit.
Nothing is deleted: directories removed from the manifest remain for in-flight readers, and
:func:`motelake.maintenance.storage.list_reclaimable_paths` lists them.
"""

from __future__ import annotations

import dataclasses
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from motelake.functions.clock import (
    as_utc,
    in_supported_year_range,
    in_time_range,
    utc_date,
)
from motelake.operators.joins import null_safe_join
from motelake.operators.layout import empty_frame
from motelake.schema import BIGINT, STRING, concat_schemas, make_schema
from motelake.session import cached, configure_session
from motelake.sources import files
from motelake.store import listings
from motelake.store.listings import DEFAULT_BUCKET, ManifestEntry, Manifest, Mark

DAY_COLUMN = "chunk_date"
WRITE_COLUMN = "write"
BUCKET_COLUMN = "section"

# A (partition date, bucket number) pair. The date is None if the table is not partitioned by date.
PartitionBucket = tuple[date | None, int]

_PARTITION_SCHEMA = make_schema(write=STRING, chunk_date=DateType())
_COMMIT_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """A concurrent job committed a conflicting change. Nothing was committed, so the job can be retried."""


class Table:
    """A handle to an existing table, partitioned by the UTC date of ``time_column`` unless that is ``None``.

    Tables updated by streaming jobs also set ``section_by``, a SQL expression for a small bucket number such as an
    hour or a hash bucket. A bucket gets a dedicated directory on its first update, and is then rewritten independently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path
        self._known = listings.newest(spark, path)
        self.schema = self._known.schema
        self.time_column = self._known.time_column
        self.section_by = self._known.section_by

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
        section_by: str = "",
    ) -> Table:
        """Open the table at ``path``, creating an empty one if it does not exist."""
        if not cls.exists(spark, path):
            listings.add(
                spark, path, Manifest(0, schema, time_column, (), {}, section_by)
            )
        return cls(spark, path)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at ``path``."""
        return listings.get_latest_version(spark, path) is not None

    def listing(self) -> Manifest:
        """Return the latest manifest."""
        manifest = self._known = listings.newest(self.spark, self.path, self._known)
        return manifest

    def folders(
        self, day_filter: Callable[[date], bool] | None = None
    ) -> list[ManifestEntry]:
        """Return the current manifest entries, optionally only those whose date satisfies ``day_filter``."""
        return [
            entry
            for entry in self.listing().folders
            if day_filter is None or day_filter(entry.day)
        ]

    def folders_touched_by(self, df: DataFrame) -> list[ManifestEntry]:
        """Return the current manifest entries for the dates present in ``df``."""
        days = distinct_days(df, self.time_column)
        return self.folders(lambda day: day in days)

    def sections_of(self, df: DataFrame) -> set[PartitionBucket]:
        """Return the distinct ``(day, bucket)`` pairs in ``df``. The collect is bounded by days x buckets per day."""
        return {
            tuple(row)
            for row in df.select(self._day(), self._section()).distinct().collect()
        }

    def read(
        self, folders: Collection[ManifestEntry] | None = None, with_day: bool = False
    ) -> DataFrame:
        """Read a snapshot of ``folders``, by default the whole table. Later commits do not affect the result."""
        paths = self._paths(self.folders() if folders is None else folders)
        schema = concat_schemas(self.schema, _PARTITION_SCHEMA)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = (
            reader.parquet(*paths).drop(BUCKET_COLUMN)
            if paths
            else empty_frame(self.spark, schema)
        )
        return df.drop(WRITE_COLUMN) if with_day else df.drop(WRITE_COLUMN, DAY_COLUMN)

    def scan(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        with_day: bool = False,
    ) -> DataFrame:
        """Read the rows in ``[start, end)``. Other date partitions are pruned before file listing."""
        first_day = date.min if start is None else as_utc(start).date()
        last_day = (
            date.max if end is None else (as_utc(end) - datetime.resolution).date()
        )
        df = self.read(self.folders(lambda day: first_day <= day <= last_day), with_day)
        return df.filter(in_time_range(self.time_column, start, end))

    def file_sizes(self, folders: Collection[ManifestEntry] | None = None) -> DataFrame:
        """Return one row per data file with its ``length``, write ID and partition date, without opening any file."""
        paths = self._paths(self.folders() if folders is None else folders)
        if not paths:
            return empty_frame(
                self.spark,
                concat_schemas(make_schema(length=BIGINT), _PARTITION_SCHEMA),
            )
        files_df = self.spark.read.load(
            paths, format="binaryFile", basePath=f"{self.path}/data"
        )
        day = F.col(DAY_COLUMN) if self.time_column else F.lit(None)
        return files_df.select(
            "length", WRITE_COLUMN, day.cast("date").alias(DAY_COLUMN)
        )

    def unlisted_paths(self) -> list[str]:
        """Return the paths of old manifests and of data directories that the current version does not reference."""

        def find_orphans(parent: str, live_paths: list[str]) -> list[str]:
            orphans = []
            for path in (
                f"{parent}/{name}" for name in files.list_names(self.spark, parent)
            ):
                live_subpaths = [
                    live_path
                    for live_path in live_paths
                    if live_path.startswith(f"{path}/")
                ]
                if path not in live_paths:
                    orphans += (
                        find_orphans(path, live_subpaths) if live_subpaths else [path]
                    )
            return orphans

        return listings.list_old_manifest_paths(self.spark, self.path) + find_orphans(
            f"{self.path}/data", self._paths(self.folders())
        )

    def append(
        self,
        df: DataFrame,
        mark: Mark | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Append ``df`` using :meth:`write`. If ``mark`` is already committed, do nothing and return ``False``."""
        if self.listing().has(mark):
            return False
        self.publish(self.write(df, arrange=arrange), mark=mark)
        return True

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.replace(self.folders(), df)

    def replace(
        self,
        folders: Collection[ManifestEntry],
        df: DataFrame,
        mark: Mark | None = None,
    ) -> None:
        """Replace ``folders`` with ``df``, unless ``mark`` is already committed.

        ``df`` becomes the entire content of its date partitions, so any other entry in them is a conflict.
        """
        if not self.listing().has(mark):
            self.publish(self.write(df), folders, mark, beside=())

    def revise(
        self,
        sections: Collection[PartitionBucket],
        transform: Callable[[DataFrame], DataFrame],
        mark: Mark | None = None,
    ) -> None:
        """Rewrite the directories that contain ``sections`` with ``transform``, unless ``mark`` is already committed.

        ``transform`` may also receive rows of other buckets. It must pass them through and add no rows to those buckets.
        """
        manifest = self.listing()
        if sections and not manifest.has(mark):
            entries = manifest.holding(sections)
            self.publish(
                self.write(transform(self.read(entries)), sections=sections),
                entries,
                mark,
                beside=manifest.folders,
            )

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], mark: Mark | None = None
    ) -> None:
        """Upsert ``updates`` on ``keys``, which must determine each row's date partition and bucket."""

        def merge_updates(existing: DataFrame) -> DataFrame:
            return null_safe_join(
                existing, updates.select(*keys), keys, "left_anti"
            ).unionByName(updates)

        with cached(updates):
            self.revise(self.sections_of(updates), merge_updates, mark)

    def write(
        self,
        df: DataFrame,
        kind: str = "rows",
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        sections: Collection[PartitionBucket] = (),
        **options,
    ) -> list[ManifestEntry]:
        """Stage ``df`` in new directories that are not part of the table until :meth:`publish` commits them.

        The buckets in ``sections`` get dedicated directories. Rows are rebalanced by partition, so Spark splits a large
        day across tasks. ``arrange`` overrides the rebalancing, and ``options`` are passed to the Parquet writer.
        """
        df = self._checked(df)
        partition_cols = [DAY_COLUMN] if self.time_column else []
        if self.section_by:
            bucket_keys = [
                f"{day}/{bucket}" if day else f"{bucket}" for day, bucket in sections
            ]
            has_own_dir = F.concat_ws("/", self._day(), self._section()).isin(
                bucket_keys
            )
            df = df.withColumn(
                BUCKET_COLUMN,
                F.when(has_own_dir, self._section()).otherwise(DEFAULT_BUCKET),
            )
            partition_cols.append(BUCKET_COLUMN)
        df = arrange(df) if arrange else df.hint("rebalance", *partition_cols)
        write_id = f"{kind}-{uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{WRITE_COLUMN}={write_id}"
        df.write.options(**options).partitionBy(partition_cols).parquet(output_path)

        def list_partition_values(path: str) -> list[str]:
            return [
                name.partition("=")[2] for name in files.list_names(self.spark, path)
            ]

        days = (
            map(date.fromisoformat, list_partition_values(output_path))
            if self.time_column
            else [None]
        )
        if not self.section_by or (self.time_column and not sections):
            return [ManifestEntry(write_id, day) for day in days]
        return [
            ManifestEntry(write_id, day, int(bucket))
            for day in days
            for bucket in list_partition_values(self._day_path(write_id, day))
        ]

    def publish(
        self,
        added: Sequence[ManifestEntry],
        removed: Collection[ManifestEntry] = (),
        mark: Mark | None = None,
        beside: Collection[ManifestEntry] | None = None,
    ) -> None:
        """Atomically add and remove manifest entries and record ``mark``.

        Concurrently added entries are preserved. If ``beside`` is given, it lists the only entries allowed to remain
        in the date partitions of ``added``; any other raises :class:`ConcurrentModificationError`.
        """
        removed_entries = set(removed)
        allowed_entries = set(beside or ())
        guarded_days = {entry.day for entry in added if beside is not None}

        def apply_changes(current: Manifest) -> Manifest:
            retained = [
                entry for entry in current.folders if entry not in removed_entries
            ]
            has_conflict = any(
                entry.day in guarded_days and entry not in allowed_entries
                for entry in retained
            )
            if (
                has_conflict
                or not removed_entries.issubset(current.folders)
                or current.has(mark)
            ):
                raise ConcurrentModificationError(self.path)
            marks = (
                current.marks
                if mark is None
                else {**current.marks, mark.source: mark.position}
            )
            return dataclasses.replace(
                current, folders=(*retained, *added), marks=marks
            )

        self._advance(apply_changes)

    def reset(self, folders: Sequence[ManifestEntry], marks: Mapping[str, int]) -> None:
        """Atomically replace all of the table's entries and source offsets with ``folders`` and ``marks``."""
        self._advance(
            lambda current: dataclasses.replace(
                current, folders=tuple(folders), marks=marks
            )
        )

    def _advance(self, update_manifest: Callable[[Manifest], Manifest]) -> None:
        """Commit the next manifest version, retrying if another application commits that version first."""
        with _COMMIT_LOCK:
            while True:
                current = self.listing()
                next_manifest = dataclasses.replace(
                    update_manifest(current), version=current.version + 1
                )
                if listings.add(self.spark, self.path, next_manifest):
                    return

    def _checked(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and add its date partition column, if the table has one.

        A schema mismatch fails immediately; a null or out-of-range timestamp fails during the write.
        """
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if mismatches := expected_dtypes.symmetric_difference(df.dtypes):
            raise ValueError(
                f"The rows and the table at {self.path} differ in {sorted(mismatches)}."
            )
        if self.time_column is None:
            return df
        time_error = F.raise_error(
            f"{self.time_column} must not be null or outside the years 1 to 9999"
        )
        day = F.when(
            in_supported_year_range(self.time_column), utc_date(self.time_column)
        ).otherwise(time_error)
        return df.withColumn(DAY_COLUMN, day)

    def _day(self) -> Column:
        return (
            utc_date(self.time_column) if self.time_column else F.lit(None).cast("date")
        )

    def _section(self) -> Column:
        return F.expr(self.section_by) if self.section_by else F.lit(DEFAULT_BUCKET)

    def _day_path(self, write_id: str, day: date | None) -> str:
        return f"{self.path}/data/{WRITE_COLUMN}={write_id}" + (
            f"/{DAY_COLUMN}={day}" if day else ""
        )

    def _paths(self, folders: Collection[ManifestEntry]) -> list[str]:
        return [
            self._day_path(write_id, day)
            + (f"/{BUCKET_COLUMN}={bucket}" if self.section_by else "")
            for write_id, day, bucket in folders
        ]


def distinct_days(df: DataFrame, time_column: str) -> set[date]:
    """Return the distinct UTC dates in ``time_column``. Only one row per date is collected to the driver."""
    return {row[0] for row in df.select(utc_date(time_column)).distinct().collect()}
