"""Per-key outlier detection using z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import has_multiple_values
from motelake.operators.joins import sized_lookup

# Floating-point tolerance, so that a value exactly on the threshold is not flagged, regardless of summation order.
_TIE_MARGIN = 1 + 1e-11


def is_outlier(
    value: Column, mean: Column, stddev: Column, z_threshold: float
) -> Column:
    """Return whether ``value`` is strictly more than ``z_threshold`` standard deviations from ``mean``."""
    return F.abs(value - mean) > stddev * (z_threshold * _TIE_MARGIN)


def compute_baselines(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``mean`` and sample standard ``deviation`` for each key with at least two distinct values."""
    return (
        df.filter(all_not_null(*keys, value_col))
        .groupBy(*keys)
        .agg(
            F.avg(value_col).alias("mean"),
            F.when(has_multiple_values(value_col), F.stddev_samp(value_col)).alias(
                "deviation"
            ),
        )
        .filter(F.col("deviation").isNotNull())
    )


def find_outliers(
    df: DataFrame,
    baselines: DataFrame,
    keys: Sequence[str],
    value_col: str,
    z_threshold: float,
) -> DataFrame:
    """Return the rows of a batch or streaming DataFrame that are outliers relative to ``baselines``.

    ``baselines`` is the output of :func:`compute_baselines`. Adds its columns and ``distance``, the absolute z-score.
    """
    value = F.col(value_col)
    mean = F.col("mean")
    stddev = F.col("deviation")
    return (
        df.join(sized_lookup(baselines), list(keys))
        .filter(is_outlier(value, mean, stddev, z_threshold))
        .withColumn("distance", F.try_divide(F.abs(value - mean), stddev))
    )
