"""An incrementally maintained table of the latest reading for each device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motelake.functions.ordering import latest_first_order
from motelake.operators.joins import null_safe_join
from motelake.operators.ranking import first_per_key, latest_per_key
from motelake.schema import LATEST_COLUMNS, READING_SCHEMA
from motelake.session import checkpoint
from motelake.store import SensorStore, Table
from motelake.store.sensor_store import DEVICE_BUCKET_EXPR

LATEST_TABLE = "latest_readings"
LATEST_SCHEMA = StructType([READING_SCHEMA[name] for name in LATEST_COLUMNS])


def latest_table(store: SensorStore) -> Table:
    """Return the latest-readings table, bucketed by device."""
    return store.side_table(LATEST_TABLE, LATEST_SCHEMA, section_by=DEVICE_BUCKET_EXPR)


def upsert_latest(table: Table, batch_df: DataFrame) -> None:
    """Upsert a batch of readings. An older reading never replaces a newer one, so replaying a batch is idempotent.

    Only the buckets of the batch's devices are read, and only those with changes are rewritten.
    """
    incoming_df = checkpoint(
        latest_per_key(batch_df.select(*LATEST_COLUMNS), ["device_name"])
    )
    existing_df = table.read(table.listing().holding(table.sections_of(incoming_df)))
    candidates = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("is_new", F.lit(True))
    )
    latest_df = first_per_key(
        candidates,
        ["device_name"],
        [*latest_first_order(LATEST_COLUMNS), F.col("is_new")],
    )
    table.upsert(latest_df.filter("is_new").drop("is_new"), ["device_name"])


def with_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each device's merge ``action`` relative to ``before``: inserted, updated or kept."""
    row = F.struct(*LATEST_COLUMNS)
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == row, "kept")
        .otherwise("updated")
    )
    joined_df = null_safe_join(
        after,
        before.select("device_name", row.alias("earlier")),
        ["device_name"],
        "left",
    )
    return joined_df.select(*LATEST_COLUMNS, action.alias("action"))
