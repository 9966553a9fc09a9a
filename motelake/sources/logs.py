"""Read and write text log files and assign line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motelake.operators.joins import sized_lookup
from motelake.session import configure_session


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, including blank ones, from the UTF-8 files at ``path``, along with their file and input split.

    ``path`` may be a file, directory or glob. Raises an error if it matches nothing.
    """
    return with_file_splits(configure_session(spark).read.text(path))


def write_log(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text files to a new directory."""
    lines.select("line").write.text(path)


def with_file_splits(text_df: DataFrame) -> DataFrame:
    """Add the file path and input split offset to each row of a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` that is consecutive within each split. It is nondeterministic, so materialize the result."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def assign_line_ids(materialized_df: DataFrame) -> DataFrame:
    """Convert materialized positions to ``line_id``, the 1-based line number within each file.

    Each split's offset is derived from cumulative line counts, which avoids shuffling the lines or reading a large
    file in a single task.
    """
    split_keys = ["log_file", "split_start"]
    file_window = Window.partitionBy("log_file").orderBy("split_start")
    offsets_df = (
        materialized_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *split_keys,
            (F.sum("lines").over(file_window) - F.col("last_position")).alias("shift"),
        )
    )
    numbered_df = materialized_df.join(
        sized_lookup(offsets_df), split_keys, "left"
    ).withColumn("line_id", F.expr("position + shift"))
    return numbered_df.drop("split_start", "position", "shift")
