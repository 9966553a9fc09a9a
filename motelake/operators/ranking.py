"""First rows per key, global ranks and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.ordering import latest_first_order
from motelake.session import checkpoint


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark also applies ``row_number() = 1`` before the shuffle, so even a skewed key shuffles only one row
    per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the latest ``time`` for each key, breaking ties by sorting on the other columns."""
    return first_per_key(
        df,
        keys,
        latest_first_order(column for column in df.columns if column not in keys),
    )


def with_global_rank(
    df: DataFrame, order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a 1-based global rank without moving all rows to one partition. ``order`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only one summary row per partition is collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.max(output_column)).collect()
    )
    offsets, cumulative_rows = [], 0
    for partition_id, row_count, last_id in sorted(partition_stats):
        cumulative_rows += row_count
        offsets += [0] * (partition_id - len(offsets)) + [cumulative_rows - last_id]
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_range")
    return sorted_df.withColumn(output_column, F.col(output_column) + offset).drop(
        "_range"
    )


def median_value(keys: Sequence[str], value_column: str, count_column: str) -> Column:
    """Return ``value_column`` on the histogram rows at a key's median position, and null on all other rows.

    ``count_column`` holds the frequency of each key and value. Averaging the result per key gives the exact median.
    """
    window = Window.partitionBy(*keys).orderBy(value_column)
    cumulative_count = F.sum(count_column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(count_column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return F.when(
        (2 * cumulative_count >= total)
        & (2 * (cumulative_count - F.col(count_column)) <= total),
        F.col(value_column),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of the non-null values per key, omitting keys that have none.

    Values are pre-aggregated into counts before the shuffle, so only a key's distinct values are sorted.
    """
    histogram = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
    )
    middle_values = histogram.withColumn(
        output_column, median_value(keys, value_column, "_rows")
    )
    return middle_values.groupBy(*keys).agg(F.avg(output_column).alias(output_column))
