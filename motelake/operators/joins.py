"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from motelake.functions.clock import duration_micros, time_bucket
from motelake.session import checkpoint, configure_session

BROADCAST_LIMIT_SETTING = "spark.motelake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# The Bloom filter has at most 2 ** _SIEVE_BITS words of 64 bits.
_SIEVE_BITS = 19


def sized_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and choose the join strategy from its estimated size.

    Within the broadcast limit it is broadcast, so the large side is never shuffled and its skew does not matter.
    Above the limit a sort-merge join is used. The checkpointed lookup enters that join as a plain shuffle,
    which adaptive query execution (AQE) requires in order to split skewed partitions.
    """
    spark = configure_session(lookup.sparkSession)
    broadcast_limit = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    checkpointed = checkpoint(lookup)
    size_bytes = (
        checkpointed.agg(F.sum(_estimate_row_bytes(checkpointed))).first()[0] or 0
    )
    return (
        F.broadcast(checkpointed)
        if size_bytes <= broadcast_limit
        else checkpointed.hint("merge")
    )


def split_by_candidate_keys(
    rows: DataFrame, key: Sequence[Column], candidate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those whose ``key`` may be in ``candidate_keys`` and the rest.

    The candidate keys must have the same types as ``key``. They are broadcast as a Bloom filter of bounded size, so
    more keys mean more false positives in the first DataFrame. A key containing a null always goes to the second.
    """
    word_index = F.shiftright("_hash", 64 - _SIEVE_BITS)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hashes = candidate_keys.select(F.xxhash64(*candidate_keys.columns).alias("_hash"))
    bloom_filter = F.broadcast(
        checkpoint(
            hashes.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
    )
    has_no_nulls = ~F.array_contains(
        F.array(*(column.isNull() for column in key)), True
    )
    hashed = rows.withColumn("_hash", F.when(has_no_nulls, F.xxhash64(*key)))
    might_contain = [
        F.col("_word") == word_index,
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask,
    ]
    return tuple(
        hashed.join(bloom_filter, might_contain, how).drop("_hash", "_word", "_bits")
        for how in ("inner", "left_anti")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys`` using null-safe equality. Key columns appear only once."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def as_of_join(
    rows: DataFrame,
    observations: DataFrame,
    time: str,
    observed_at: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to the latest observation at or before its ``time`` that is at most ``tolerance`` old.

    Unmatched rows are dropped, and ``observed_at`` must be unique. Time is split into buckets of length
    ``tolerance``, so an observation can only match rows in its own bucket or the next. Replicating it to both
    makes this an equi-join and avoids a global sort.
    """
    observation_bucket = F.unix_micros(time_bucket(tolerance, observed_at))
    bucket_window = Window.partitionBy("_bucket").orderBy(observed_at)
    validity_intervals = observations.withColumn(
        "_bucket",
        F.explode(
            F.array(observation_bucket, observation_bucket + duration_micros(tolerance))
        ),
    ).withColumn("_superseded_at", F.lead(observed_at).over(bucket_window))
    age_micros = F.unix_micros(time) - F.unix_micros(observed_at)
    is_latest = F.col("_superseded_at").isNull() | (
        F.col(time) < F.col("_superseded_at")
    )
    return (
        rows.withColumn("_bucket", F.unix_micros(time_bucket(tolerance, time)))
        .join(sized_lookup(validity_intervals), "_bucket")
        .filter(age_micros.between(0, duration_micros(tolerance)) & is_latest)
        .drop("_bucket", "_superseded_at")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column and for the header, plus variable-length data."""
    size_bytes = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size_bytes
