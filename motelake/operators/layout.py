"""Helpers that control partitioning and the physical plan without changing query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motelake.session import rebind_to_session, clone_session

# Limits for writing without a shuffle: maximum open files per task and minimum average rows per file.
MAX_OPEN_FILES = 32
MIN_ROWS_PER_FILE = 5000


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive ``column`` so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining each expression it references. It does not push one
    below a generator.
    """
    return F.explode(F.array(column))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so evaluating it launches no tasks."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work.

    An input that already has enough partitions is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Prepare ``df`` for a write partitioned by ``partition_col``, scanning that column once to choose a strategy.

    If the input partitions hold many rows of few distinct values, such as dates in a long log, they are written
    without a shuffle or sort. Small or scattered inputs are rebalanced to avoid producing many small files.
    """
    rows_per_file = (
        df.select(F.spark_partition_id().alias("_task"), partition_col)
        .groupBy("_task", partition_col)
        .count()
    )
    num_files, num_tasks, num_rows = rows_per_file.agg(
        F.count("*"), F.count_distinct("_task"), F.sum("count")
    ).first()
    if (
        not num_files
        or num_files > MAX_OPEN_FILES * num_tasks
        or num_rows < MIN_ROWS_PER_FILE * num_files
    ):
        return df.hint("rebalance", partition_col)
    concurrent_writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
    }
    return rebind_to_session(df, clone_session(df.sparkSession, concurrent_writer_conf))


def skew_safe_sort(
    df: DataFrame, order: Sequence[Column], rare: bool = False
) -> DataFrame:
    """Sort unaggregated rows that may include any number of exact duplicates.

    A plain sort sends equal rows to one task; breaking ties by input partition ID lets them span several. A sort
    also evaluates its input twice, first to sample it. Set ``rare`` when ``df`` is a highly selective filter of a
    large scan: the rows are then shuffled beforehand, so that the scan is not repeated.
    """
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return (
        (with_partition_id.repartition("_origin") if rare else with_partition_id)
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
