"""JSON manifests that record which data directories make up each version of a table."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from motelake.sources import files

# Catch-all bucket for the rows of a date partition whose own bucket has no dedicated directory.
DEFAULT_BUCKET = -1
# Versions between pointer updates. Version lookup starts at the pointer, so its cost does not grow with history.
_POINTER_UPDATE_INTERVAL = 8


class ManifestEntry(NamedTuple):
    """The data directory of one write, date and bucket; ``day`` is ``None`` if there is no date partitioning."""

    write: str
    day: date | None
    section: int = DEFAULT_BUCKET


class Mark(NamedTuple):
    """A source's load offset. It is committed atomically with the data, which makes replays idempotent."""

    source: str
    position: int = 0


@dataclass(frozen=True)
class Manifest:
    """One version of a table: its data directories and the committed offset of each source."""

    version: int
    schema: StructType
    time_column: str | None
    folders: tuple[ManifestEntry, ...]
    marks: Mapping[str, int]
    section_by: str = ""

    def has(self, mark: Mark | None) -> bool:
        """Return whether ``mark`` is given and its source has been committed up to at least that offset."""
        return (
            mark is not None
            and mark.source in self.marks
            and self.marks[mark.source] >= mark.position
        )

    def holding(
        self, buckets: Collection[tuple[date | None, int]]
    ) -> list[ManifestEntry]:
        """Return the entries that contain the rows of the given ``(day, bucket)`` pairs."""
        existing = {(entry.day, entry.section) for entry in self.folders}
        resolved = {
            (day, bucket if (day, bucket) in existing else DEFAULT_BUCKET)
            for day, bucket in buckets
        }
        return [
            entry for entry in self.folders if (entry.day, entry.section) in resolved
        ]


def add(spark: SparkSession, table_path: str, manifest: Manifest) -> bool:
    """Write a manifest. If its version already exists, write nothing and return ``False``."""
    payload = json.dumps(
        {**vars(manifest), "schema": manifest.schema.jsonValue()},
        default=date.isoformat,
    )
    is_created = files.create_text(
        spark, _manifest_path(table_path, manifest.version), payload
    )
    if (
        is_created
        and manifest.version
        and manifest.version % _POINTER_UPDATE_INTERVAL == 0
    ):
        files.write_text(spark, f"{table_path}/pointer", str(manifest.version))
    return is_created


def newest(
    spark: SparkSession, table_path: str, cached_manifest: Manifest | None = None
) -> Manifest:
    """Return the latest manifest, reusing ``cached_manifest`` if it is still current."""
    version = get_latest_version(
        spark, table_path, cached_manifest and cached_manifest.version
    )
    if version is None:
        raise FileNotFoundError(f"There is no table at {table_path}.")
    if cached_manifest and cached_manifest.version == version:
        return cached_manifest
    payload = json.loads(files.read_text(spark, _manifest_path(table_path, version)))
    entries = tuple(
        ManifestEntry(write_id, day and date.fromisoformat(day), *rest)
        for write_id, day, *rest in payload["folders"]
    )
    return Manifest(
        **{
            **payload,
            "schema": StructType.fromJson(payload["schema"]),
            "folders": entries,
        }
    )


def get_latest_version(
    spark: SparkSession, table_path: str, min_version: int | None = None
) -> int | None:
    """Return the latest version, or ``None`` if the table does not exist.

    The manifest directory is only listed while it is small: in a new table, or just after old manifests were deleted.
    """
    version = (
        _read_version_pointer(spark, table_path) if min_version is None else min_version
    )
    if version is None or not files.exists(spark, _manifest_path(table_path, version)):
        file_name = files.last_name(spark, f"{table_path}/listings/*.json")
        return file_name and int(file_name.removesuffix(".json"))
    step = 1
    while step:
        if files.exists(spark, _manifest_path(table_path, version + step)):
            version, step = version + step, 2 * step
        else:
            step //= 2
    return version


def list_old_manifest_paths(spark: SparkSession, table_path: str) -> list[str]:
    """Return the paths of all manifests except the latest."""
    return [
        f"{table_path}/listings/{name}"
        for name in files.list_names(spark, f"{table_path}/listings")[:-1]
    ]


def _read_version_pointer(spark: SparkSession, table_path: str) -> int | None:
    path = f"{table_path}/pointer"
    try:
        return int(files.read_text(spark, path)) if files.exists(spark, path) else None
    except (ValueError, Py4JJavaError):
        # The pointer was read mid-write. It is only an optimization, so it is safe to ignore.
        return None


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/listings/{version:012d}.json"
