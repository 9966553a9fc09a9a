"""Helpers for reading corpus tables and joining operator results back to the documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motelake.operators.joins import sized_lookup
from motelake.session import configure_session, written

# Text rows are much wider than Spark's default batch sizes assume.
BATCH_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory: ``documents``, ``labels`` or ``benchmark``."""
    for key, value in BATCH_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each step's shuffle files when it finishes instead of at garbage collection.

    A chain of materialized steps then needs disk space only for its largest step, not for all steps combined.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def text_hash(column: str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256, a compact shuffle key that does not rely on document IDs."""
    return F.unhex(F.substring(F.sha2(text_or_empty(column), 256), 1, 32))


def assign_fold(num_folds: int) -> Column:
    """Return the document's train/test fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields as columns, replacing any with the same names."""
    temp_name = temp_column_name()
    struct_df = docs.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def left_join_results(
    docs: DataFrame, join_key: Column, results_df: DataFrame, are_rare: bool = True
) -> DataFrame:
    """Left-join ``results_df`` on its unique ``key`` column, adding its other columns (null for unmatched documents).

    If ``are_rare`` is true, the results are sized first and broadcast when small, which avoids shuffling the texts.
    Otherwise this is a sort-merge join, in which Spark splits the skewed keys of heavily duplicated texts.
    """
    temp_key = temp_column_name()
    temp_names = {name: temp_column_name() for name in results_df.columns}
    lookup_df = (sized_lookup if are_rare else written)(
        results_df.withColumnsRenamed(temp_names)
    )
    joined_df = docs.withColumn(temp_key, join_key).join(
        lookup_df, F.col(temp_key) == F.col(temp_names["key"]), "left"
    )
    result_cols = {
        name: F.col(temp_name)
        for name, temp_name in temp_names.items()
        if name != "key"
    }
    return joined_df.withColumns(result_cols).drop(temp_key, *temp_names.values())


def transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that drops rows or modifies ``text``, and return only the columns of ``docs``.

    The other columns are packed into a temporary struct so they cannot collide with the transform's own columns.
    ``n_chars``, if present, is recomputed for modified texts.
    """
    original = F.col(temp_name := temp_column_name())
    transformed_df = transform(
        docs.select(
            "text", F.struct("*").withField("text", F.xxhash64("text")).alias(temp_name)
        )
    )
    columns = {column: original[column] for column in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(
            F.xxhash64("text") != original["text"], length
        ).otherwise(original["n_chars"])
    return transformed_df.select(
        *(value.alias(column) for column, value in columns.items())
    )


def with_char_count(docs: DataFrame) -> DataFrame:
    """Add or replace ``n_chars``, the text length in code points."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))
