"""Sessionisation and run detection for per-key time series.

A window over all rows of a key would send a hot key to a single task. These operators pre-aggregate each
time slice first, so the data finally sorted per key scales with the time span rather than the event volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.clock import (
    DAY,
    timestamp_literal,
    duration_micros,
    time_bucket,
)

_RUN_COLUMNS = ("valid_from", "last_seen", "valid_to", "previous_value")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's spans (``start`` to ``end``) that overlap or are at most ``gap`` apart.

    An event is a zero-length span. ``measures`` maps each additional column to an aggregate function that
    can be reapplied to partial results, such as sum or max. The output can be merged again.
    """
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(agg_fn(column).alias(column) for column, agg_fn in measures.items()),
    ]
    # Spans that start in the same bucket of width `gap` always merge, so they can be aggregated without sorting.
    buckets = spans.groupBy(*keys, time_bucket(gap, "start").alias("_slot")).agg(
        *aggregations
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_breaks",
            F.unix_micros("start") - F.unix_micros(previous_max_end)
            > duration_micros(gap),
        )
        .withColumn("_span", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_span")
        .agg(*aggregations)
        .drop("_span")
    )


def count_sessions(events: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Return ``start``, ``end`` and the ``events`` count per session: a key's events at most ``gap`` apart.

    A gap of seconds can produce millions of buckets for a hot key, so each day is sessionised separately.
    Only sessions within ``gap`` of midnight are then merged across days.
    """
    spans = events.select(
        *keys,
        time_bucket(DAY).alias("_day"),
        F.col("time").alias("start"),
        F.col("time").alias("end"),
        F.lit(1).alias("events"),
    )
    daily = merge_spans(spans, [*keys, "_day"], gap, {"events": F.sum}).drop("_day")
    near_midnight = time_bucket(DAY, F.col("start") - gap) != time_bucket(
        DAY, F.col("end") + gap
    )
    return daily.filter(~near_midnight).union(
        merge_spans(daily.filter(near_midnight), keys, gap, {"events": F.sum})
    )


def compute_runs_per_slice(
    points: DataFrame, keys: Sequence[str], value_column: str, slice_width: timedelta
) -> DataFrame:
    """Compute runs of a constant, non-null ``value_column`` per key and time slice; see :func:`merge_runs`.

    ``points`` must have one row per key and ``time``. A run spans ``valid_from`` to ``last_seen`` and keeps
    the other columns of its first point. ``valid_to`` is the start of the next run and ``previous_value``
    is the value of the previous run; both are null at slice boundaries.
    """
    runs = points.withColumns(
        {
            "valid_from": F.col("time"),
            "last_seen": F.col("time"),
            "valid_to": F.lit(None).cast("timestamp"),
            "previous_value": F.lit(None).cast(points.schema[value_column].dataType),
        }
    ).drop("time")
    return _merge_adjacent_runs(
        runs, keys, value_column, time_bucket(slice_width, "valid_from")
    )


def merge_runs(
    runs: DataFrame,
    keys: Sequence[str],
    value_column: str,
    within: timedelta | None = None,
) -> DataFrame:
    """Merge the output of :func:`compute_runs_per_slice` into maximal runs.

    If ``within`` is set, runs are merged only inside buckets of that width and can be merged again later.
    Only the first and last run of each slice are grouped per key. The others are already complete and each
    forms its own group, which avoids skew even for a key whose value changes constantly.
    """
    is_complete = F.col("previous_value").isNotNull() & F.col("valid_to").isNotNull()
    merge_bucket = None if within is None else time_bucket(within, "valid_from")
    return _merge_adjacent_runs(
        runs,
        keys,
        value_column,
        F.when(is_complete, F.col("valid_from")).otherwise(merge_bucket),
    )


def filter_running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    slice_width: timedelta,
) -> DataFrame:
    """Keep rows whose ``value_column`` is strictly greater than in every earlier row with the same key.

    The first column of ``order`` must be a timestamp, which defines the time slices; nulls sort first. Each row
    is compared with the earlier rows in its slice and with the maximum of all earlier slices.
    """
    sliced = df.withColumn(
        "_slice",
        F.coalesce(time_bucket(slice_width, order[0]), timestamp_literal(datetime.min)),
    )
    earlier_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_maxima = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max(value_column).alias("_peak"))
        .select(*keys, "_slice", F.max("_peak").over(earlier_slices).alias("_bar"))
    )
    return (
        sliced.join(previous_maxima, [*keys, "_slice"])
        .withColumn("_bar", F.greatest("_bar", F.max(value_column).over(earlier_rows)))
        .filter(F.col("_bar").isNull() | (F.col(value_column) > F.col("_bar")))
        .select(*df.columns)
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_column: str, group_key: Column
) -> DataFrame:
    window = Window.partitionBy(*keys, "_group").orderBy("valid_from")
    passthrough_columns = [
        column
        for column in runs.columns
        if column not in (*keys, value_column, *_RUN_COLUMNS)
    ]
    linked_runs = runs.withColumn("_group", group_key).withColumns(
        {
            "previous_value": F.coalesce(
                "previous_value", F.lag(value_column).over(window)
            ),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    return (
        linked_runs.withColumn(
            "_run",
            F.count_if(F.col("previous_value") != F.col(value_column)).over(window),
        )
        .groupBy(*keys, "_group", "_run", value_column)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            *(
                F.min_by(column, "valid_from").alias(column)
                for column in ("previous_value", *passthrough_columns)
            ),
        )
        .drop("_group", "_run")
    )
