"""Outlier-resistant temperature baselines using iterative sigma clipping.

The readings are scanned once and aggregated to a count per device and distinct temperature (a "level"). Sensor
values are quantised, so a device has few levels and all clipping rounds run as window functions in a single stage.
Devices with too many levels for one task fall back to distributed aggregations and joins for the same steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.nulls import all_not_null
from motelake.operators.joins import sized_lookup
from motelake.operators.outliers import is_outlier
from motelake.session import checkpoint, written

# Adds the given per-device aggregates as columns on each of the device's rows.
AttachAggregatesFn = Callable[[DataFrame, Mapping[str, Column]], DataFrame]


def clipped_baseline(
    readings: DataFrame,
    deviations: float = 3.0,
    max_rounds: int = 10,
    levels_per_task: int = 200_000,
) -> DataFrame:
    """Compute each device's sigma-clipped mean and standard deviation.

    Each round drops values more than ``deviations`` standard deviations from the mean. ``kept`` and ``dropped``
    count the device's values, and ``rounds`` counts the rounds that dropped at least one.
    """
    levels = checkpoint(
        readings.filter(all_not_null("device_name", "temperature"))
        .groupBy("device_name", F.col("temperature").alias("value"))
        .agg(F.count("*").alias("weight"), F.lit(None).cast("int").alias("dropped_in"))
    )
    skewed_devices = (
        levels.groupBy("device_name")
        .count()
        .filter(F.col("count") > levels_per_task)
        .select("device_name")
    )
    if skewed_devices.isEmpty():
        return _clip_with_windows(levels, deviations, max_rounds)
    skewed_devices = sized_lookup(skewed_devices)
    unskewed_baselines = _clip_with_windows(
        levels.join(skewed_devices, "device_name", "left_anti"), deviations, max_rounds
    )
    return unskewed_baselines.union(
        _clip_with_joins(
            levels.join(skewed_devices, "device_name", "left_semi"),
            deviations,
            max_rounds,
        )
    )


def _clip_with_windows(
    levels: DataFrame, deviations: float, max_rounds: int
) -> DataFrame:
    levels_by_round = [
        levels,
        *_iter_clipping_rounds(levels, _attach_by_window, deviations, max_rounds),
    ]
    return _summarise_clipping(levels_by_round[-1], _attach_by_window)


def _clip_with_joins(
    levels: DataFrame, deviations: float, max_rounds: int
) -> DataFrame:
    clipped = levels
    for round_num, clipped in enumerate(
        _iter_clipping_rounds(levels, _attach_by_join, deviations, max_rounds), start=1
    ):
        if clipped.filter(F.col("dropped_in") == round_num).isEmpty():
            break
    return _summarise_clipping(clipped, _attach_by_join)


def _iter_clipping_rounds(
    levels: DataFrame, attach_fn: AttachAggregatesFn, deviations: float, max_rounds: int
) -> Iterator[DataFrame]:
    """Yield the levels after each round. Dropped levels get a null ``value`` and the round number in ``dropped_in``."""
    should_drop = is_outlier(
        F.col("value"), F.col("mean"), _sample_stddev(), deviations
    ) & (F.col("low") < F.col("high"))
    retained_value = F.when(should_drop, None).otherwise(F.col("value")).alias("value")
    for round_num in range(1, max_rounds + 1):
        dropped_in = F.coalesce(F.when(should_drop, round_num), "dropped_in").alias(
            "dropped_in"
        )
        levels = _with_moments(levels, attach_fn).select(
            "device_name", retained_value, "weight", dropped_in
        )
        yield levels


def _with_moments(levels: DataFrame, attach_fn: AttachAggregatesFn) -> DataFrame:
    """Add per-device moments. Squared deviations are summed in a second pass to avoid precision loss from outliers."""
    aggregates = {
        "kept": F.expr("sum(if(value IS NULL, 0, weight))"),
        "total": F.expr("sum(value * weight)"),
        "low": F.expr("min(value)"),
        "high": F.expr("max(value)"),
    }
    with_mean = attach_fn(levels, aggregates).withColumn(
        "mean", F.expr("try_divide(total, kept)")
    )
    return attach_fn(
        with_mean, {"squares": F.expr("sum(weight * (value - mean) * (value - mean))")}
    )


def _sample_stddev() -> Column:
    return F.expr("sqrt(try_divide(if(low < high, squares, 0), kept - 1))")


def _summarise_clipping(levels: DataFrame, attach_fn: AttachAggregatesFn) -> DataFrame:
    return (
        _with_moments(levels, attach_fn)
        .groupBy("device_name")
        .agg(
            F.max("kept").alias("kept"),
            (F.sum("weight") - F.max("kept")).alias("dropped"),
            F.coalesce(F.max("dropped_in"), F.lit(0)).alias("rounds"),
            F.max("mean").alias("mean_temp"),
            F.max(_sample_stddev()).alias("std_dev"),
        )
    )


def _attach_by_window(levels: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    device_window = Window.partitionBy("device_name")
    return levels.withColumns(
        {name: aggregate.over(device_window) for name, aggregate in aggregates.items()}
    )


def _attach_by_join(levels: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    per_device = levels.groupBy("device_name").agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    return written(levels.join(sized_lookup(per_device), "device_name"))
