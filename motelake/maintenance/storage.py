"""Reports on a store's contents and disk usage. Sizes come from the data files themselves."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.analytics.inventory import table_overview
from motelake.functions.clock import is_date_in
from motelake.functions.numbers import percentage, pretty_size
from motelake.maintenance.compaction import (
    compacted_days,
    get_compaction_sizes,
    compaction_log_path,
)
from motelake.operators.layout import empty_frame
from motelake.schema import BIGINT, make_schema
from motelake.sources import files
from motelake.store import DAY_COLUMN, SensorStore, Table
from motelake.store.sensor_store import READINGS_TABLE


def is_compacted(store: SensorStore) -> Column:
    """Return a boolean column that is true if the ``chunk_date`` partition is fully compacted."""
    return is_date_in(DAY_COLUMN, compacted_days(store))


def chunk_contents(store: SensorStore) -> DataFrame:
    """Return the reading count, distinct device count and time range of each daily partition (chunk)."""
    return (
        store.readings.read(with_day=True)
        .groupBy(DAY_COLUMN)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("device_name").alias("devices"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def chunk_files(store: SensorStore) -> DataFrame:
    """Return the compaction state, file count and total size of each daily partition."""
    return (
        store.readings.file_sizes()
        .groupBy(DAY_COLUMN)
        .agg(
            is_compacted(store).alias("compacted"),
            F.count("*").alias("files"),
            F.sum("length").alias("size_bytes"),
        )
    )


def chunk_report(store: SensorStore) -> DataFrame:
    """Report the date range, size and compression state of each daily partition, newest first."""
    return (
        _count_readings_per_chunk(store)
        .join(chunk_files(store), DAY_COLUMN)
        .withColumn("size", pretty_size(F.col("size_bytes")))
        .select(
            F.concat(
                F.lit(f"{READINGS_TABLE}/"), F.col(DAY_COLUMN).cast("string")
            ).alias("chunk_name"),
            F.col(DAY_COLUMN).alias("start_date"),
            F.date_add(DAY_COLUMN, 1).alias("end_date"),
            "readings",
            "size_bytes",
            "size",
            "compacted",
            F.when(F.col("compacted"), F.col("size")).alias("compressed"),
        )
        .orderBy(F.desc("start_date"))
    )


def compression_report(store: SensorStore) -> DataFrame:
    """Report the space saved in each compacted partition, newest first."""
    before_bytes = F.col("before_bytes")
    after_bytes = F.col("after_bytes")
    return (
        _count_readings_per_chunk(store)
        .join(get_compaction_sizes(store), DAY_COLUMN)
        .withColumns(
            {
                "uncompressed": pretty_size(before_bytes),
                "compressed": pretty_size(after_bytes),
                "compression_ratio_percent": percentage(
                    before_bytes - after_bytes, before_bytes
                ),
            }
        )
        .orderBy(F.desc(DAY_COLUMN))
    )


def storage_report(store: SensorStore) -> DataFrame:
    """Report the row count, day count and on-disk bytes of every table, along with the total size of the store."""
    tables = store.tables()
    stats_df = _union_all(
        table.read(with_day=True)
        .agg(
            F.count("*").alias("row_count"), F.count_distinct(DAY_COLUMN).alias("days")
        )
        .select(
            F.lit(name).alias("table_name"),
            "*",
            _total_bytes([table]).scalar().alias("table_bytes"),
        )
        for name, table in tables.items()
    )
    totals_df = stats_df.agg(
        F.collect_list(F.struct("*")).alias("tables"),
        F.sum("table_bytes").alias("bytes"),
    )
    return totals_df.select(
        F.inline(F.sort_array("tables")),
        pretty_size(F.col("bytes")).alias("database_size"),
    )


def table_report(store: SensorStore) -> DataFrame:
    """Report each table's time column, partition counts, file count and size. No data is read."""
    return _union_all(
        table.file_sizes().agg(
            F.lit(name).alias("table_name"),
            F.lit(table.time_column).cast("string").alias("time_column"),
            F.count_distinct(DAY_COLUMN).alias("chunks"),
            F.lit(len(compacted_days(store)) if name == READINGS_TABLE else 0)
            .cast("bigint")
            .alias("compacted_chunks"),
            F.count("*").alias("files"),
            pretty_size(F.coalesce(F.sum("length"), F.lit(0))).alias("size"),
        )
        for name, table in store.tables().items()
    )


def space_report(store: SensorStore) -> DataFrame:
    """Report each table's data file bytes in use, and those reclaimable via :func:`list_reclaimable_paths`."""
    return _union_all(
        table.file_sizes()
        .select(F.col("length").alias("used"), F.lit(0).alias("stored"))
        .union(_list_data_files(table, table.path).select(F.lit(0), "length"))
        .agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("used"), F.lit(0)).alias("used_bytes"),
            F.coalesce(F.sum("stored") - F.sum("used"), F.lit(0)).alias(
                "reclaimable_bytes"
            ),
        )
        for name, table in store.tables().items()
    )


def storage_size(store: SensorStore) -> DataFrame:
    """Return one row with ``database_size``, the on-disk size of all data files, including reclaimable ones."""
    return _total_bytes(store.tables().values()).select(
        pretty_size(F.col("bytes")).alias("database_size")
    )


def table_stats(store: SensorStore) -> DataFrame:
    """Summarise the readings table as five ``metric`` and ``value`` rows, in a single scan."""
    # Report metrics, in display order.
    metrics = {
        "Total Records": F.col("total_records"),
        "Date Range": F.concat("earliest_date", F.lit(" to "), "latest_date"),
        "Days of Data": F.col("days_of_data"),
        "Unique Devices": F.col("unique_devices"),
        "Database Size": F.col("database_size"),
    }
    metric_structs = [
        F.struct(F.lit(name).alias("metric"), value.cast("string").alias("value"))
        for name, value in metrics.items()
    ]
    overview = table_overview(store.readings.read()).withColumn(
        "database_size", storage_size(store).scalar()
    )
    return overview.select(F.inline(F.array(*metric_structs)))


def list_reclaimable_paths(store: SensorStore) -> list[str]:
    """List unreferenced paths: old manifests, and folders that were dropped, replaced or orphaned by an aborted job.

    The library never deletes them. Delete them with an external tool only while no job is running, because
    the list also includes paths that a running job has not yet committed or is still reading.
    """
    return [
        path for table in store.tables().values() for path in table.unlisted_paths()
    ]


def _count_readings_per_chunk(store: SensorStore) -> DataFrame:
    return (
        store.readings.read(with_day=True)
        .groupBy(DAY_COLUMN)
        .agg(F.count("*").alias("readings"))
    )


def _total_bytes(tables: Iterable[Table]) -> DataFrame:
    file_sizes = _union_all(
        _list_data_files(table, table.path, compaction_log_path(table))
        for table in tables
    )
    return file_sizes.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))


def _list_data_files(table: Table, *roots: str) -> DataFrame:
    """Return the ``length`` of every data file under the given table roots, whether or not a manifest references it."""
    paths = [
        f"{root}/data" for root in roots if files.exists(table.spark, f"{root}/data")
    ]
    if not paths:
        return empty_frame(table.spark, make_schema(length=BIGINT))
    return table.spark.read.load(
        paths, format="binaryFile", recursiveFileLookup=True
    ).select("length")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
