"""The tables and saved views of one sensor network, stored under a single root directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motelake.functions.clock import as_utc
from motelake.operators.layout import repartition_for_write
from motelake.schema import (
    HOURLY_SCHEMA,
    LATEST_COLUMNS,
    ORIGIN_SCHEMA,
    READING_SCHEMA,
    concat_schemas,
)
from motelake.session import create_scratch_dir
from motelake.sources import files
from motelake.store.listings import Mark
from motelake.store.table import DAY_COLUMN, Table

READINGS_TABLE = "sensor_data"
HOURLY_TABLE = "sensor_data_hourly"
LATEST_VIEW = "latest_sensor_readings"

# Hash-buckets tables with one row per device, so that updating a few devices rewrites only their buckets.
DEVICE_BUCKET_EXPR = "pmod(xxhash64(device_name), 32)"

# Source name of the mark in which the retention job records the earliest retained day.
RETENTION_SOURCE = "retention"

LATEST_VIEW_SQL = f"""
SELECT {", ".join(LATEST_COLUMNS)}
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_name
        ORDER BY time DESC, {", ".join(f"{column} NULLS LAST" for column in LATEST_COLUMNS[1:])}
    ) AS recency
    FROM {READINGS_TABLE}
)
WHERE recency = 1
"""


class SensorStore:
    """A handle to an existing store. ``readings`` has one row per frame and ``hourly`` is its hourly rollup."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.readings = self.table(READINGS_TABLE)
        self.hourly = self.table(HOURLY_TABLE)

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, track_origin: bool = False
    ) -> SensorStore:
        """Create the readings table, the hourly rollup and the latest-reading view if they do not exist.

        With ``track_origin``, a new readings table also has the ``line_id`` and ``log_file`` of each frame.
        """
        schema = (
            concat_schemas(READING_SCHEMA, ORIGIN_SCHEMA)
            if track_origin
            else READING_SCHEMA
        )
        Table.create(spark, f"{root}/{READINGS_TABLE}", schema, "time")
        Table.create(
            spark,
            f"{root}/{HOURLY_TABLE}",
            HOURLY_SCHEMA,
            "hour",
            section_by="hour(hour)",
        )
        store = cls(spark, root)
        if LATEST_VIEW not in store.saved_views():
            store.save_view(LATEST_VIEW, LATEST_VIEW_SQL)
        return store

    def table(self, name: str) -> Table:
        """Open an existing table in the store."""
        return Table(self.spark, f"{self.root}/{name}")

    def side_table(
        self,
        name: str,
        schema: StructType,
        time_column: str | None = None,
        section_by: str = "",
    ) -> Table:
        """Open an auxiliary table maintained by a job, creating it on first use."""
        return Table.create(
            self.spark, f"{self.root}/{name}", schema, time_column, section_by
        )

    def tables(self) -> dict[str, Table]:
        """Return all tables under the root, keyed by name. Raise if the readings or hourly table is missing."""
        names = files.list_names(self.spark, self.root)
        table_names = {
            name for name in names if Table.exists(self.spark, f"{self.root}/{name}")
        }
        return {
            name: self.table(name)
            for name in sorted(table_names | {READINGS_TABLE, HOURLY_TABLE})
        }

    def save_view(self, name: str, statement: str) -> None:
        """Create or replace the saved view ``name`` from a ``SELECT`` over the tables and other views."""
        if not (name.isidentifier() and name.isascii()):
            raise ValueError(f"{name!r} is not a usable view name.")
        sequence_number = len(files.list_names(self.spark, f"{self.root}/views"))
        files.create_text(
            self.spark, f"{self.root}/views/{sequence_number:06d}.{name}.sql", statement
        )

    def drop_view(self, name: str) -> None:
        """Drop a saved view. The latest-reading view cannot be dropped."""
        if name == LATEST_VIEW or name not in self.saved_views():
            raise ValueError(f"There is no view {name!r} that can be dropped.")
        self.save_view(name, "")
        self.spark.catalog.dropTempView(name)

    def reset_views(self, views: Mapping[str, str]) -> None:
        """Replace all saved views with ``views``, a mapping of view name to SQL statement."""
        current_views = self.saved_views()
        for name in current_views.keys() - views.keys():
            self.drop_view(name)
        for name, statement in views.items():
            if current_views.get(name) != statement:
                self.save_view(name, statement)

    def saved_views(self) -> dict[str, str]:
        """Return the current SQL of each saved view, keyed by name, in creation order."""
        latest_files = {
            name.split(".")[1]: name
            for name in files.list_names(self.spark, f"{self.root}/views")
        }
        views = {
            view: files.read_text(self.spark, f"{self.root}/views/{name}")
            for view, name in latest_files.items()
        }
        return {view: statement for view, statement in views.items() if statement}

    def latest_readings(self) -> DataFrame:
        """Return the latest-reading view over the current snapshot of the readings table."""
        statement = self.saved_views()[LATEST_VIEW]
        return self.spark.sql(
            f"WITH {READINGS_TABLE} AS (SELECT * FROM {{readings}}) {statement}",
            readings=self.readings.read(),
        )

    def append(self, readings: DataFrame, mark: Mark | None = None) -> bool:
        """Append readings to their date partitions, including late and duplicate rows.

        A schema mismatch remaining after :meth:`fitted`, or a null timestamp, raises an error and commits nothing.
        Timestamps are scanned once up front, so that a large load already clustered by day can skip the shuffle.
        """
        return self.readings.append(
            self.fitted(readings),
            mark,
            lambda df: repartition_for_write(df, DAY_COLUMN),
        )

    def fitted(self, readings: DataFrame) -> DataFrame:
        """Drop the arrival columns, and add or drop the origin columns to match the readings table's schema."""
        df = readings.drop("arrival_id", "arrived_at")
        for field in ORIGIN_SCHEMA:
            if field.name not in self.readings.schema.names:
                df = df.drop(field.name)
            elif field.name not in df.columns:
                df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
        return df

    def lookup(
        self, start: datetime | None = None, end: datetime | None = None, **filters: str
    ) -> DataFrame:
        """Return the readings in ``[start, end)`` that match all equality ``filters``, such as ``dev_place="roof"``."""
        readings = self.readings.scan(start, end)
        for column, value in filters.items():
            readings = readings.filter(F.col(column) == value)
        return readings

    def retained_from(self) -> datetime:
        """Return the cutoff before which retention has dropped readings, or year 1 if it has never run."""
        return as_utc(
            datetime.fromordinal(self.readings.listing().marks.get(RETENTION_SOURCE, 1))
        )


def scratch_store(
    spark: SparkSession, readings: DataFrame | None = None, track_origin: bool = False
) -> SensorStore:
    """Create a temporary store that lasts until the application ends, optionally populated with ``readings``."""
    store = SensorStore.create(spark, create_scratch_dir(spark, "store"), track_origin)
    if readings is not None:
        store.append(readings)
    return store
