"""Data completeness checks: null values, low-volume days, outages and frame loss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.clock import (
    HOUR,
    as_utc,
    has_event_time,
    duration_micros,
    time_bucket,
    utc_date,
)
from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import percentage
from motelake.session import checkpoint


def null_profile(
    readings: DataFrame, fields: Sequence[str] = ("temperature", "humidity", "vdd")
) -> DataFrame:
    """Compute the null count and percentage for each of ``fields`` in a single scan."""
    null_counts = [
        F.struct(
            F.lit(field).alias("field"),
            (F.count("*") - F.count(field)).alias("null_count"),
        )
        for field in fields
    ]
    return (
        readings.agg(
            F.array(*null_counts).alias("counts"), F.count("*").alias("total_count")
        )
        .select(F.inline("counts"), "total_count")
        .withColumn(
            "null_percentage", percentage(F.col("null_count"), F.col("total_count"))
        )
    )


def readings_per_day(readings: DataFrame) -> DataFrame:
    """Count readings and distinct devices per date, newest first."""
    return (
        readings.groupBy(utc_date().alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("device_name").alias("active_devices"),
        )
        .orderBy(F.desc("day"))
    )


def data_gaps(readings: DataFrame, min_readings: int = 100) -> DataFrame:
    """Return dates in the observed range with fewer than ``min_readings`` readings, including dates with none."""
    daily_counts = checkpoint(
        readings.groupBy(utc_date().alias("day")).agg(F.count("*").alias("readings"))
    )
    date_spine = daily_counts.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.explode("days").alias("day"))
    return (
        date_spine.join(daily_counts, "day", "left")
        .fillna({"readings": 0})
        .filter(F.col("readings") < min_readings)
        .orderBy(F.desc("day"))
    )


def device_outages(
    readings: DataFrame,
    as_of: datetime | None = None,
    gap_threshold: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return each device's outages up to ``as_of``. Ongoing outages have a null ``silent_until``.

    An outage is a gap longer than ``gap_threshold``, so it cannot fit within a time bucket of that width.
    Comparing only the first and last timestamp of each bucket avoids sorting a device's readings.
    """
    as_of = as_utc(as_of)
    buckets = (
        readings.filter(
            all_not_null("device_name") & has_event_time() & (F.col("time") <= as_of)
        )
        .groupBy("device_name", time_bucket(gap_threshold))
        .agg(F.min("time").alias("first"), F.max("time").alias("silent_from"))
    )
    next_reading_time = F.lead("first").over(
        Window.partitionBy("device_name").orderBy("first")
    )
    gap_micros = F.unix_micros(
        F.coalesce("silent_until", F.lit(as_of))
    ) - F.unix_micros("silent_from")
    return (
        buckets.select(
            "device_name", "silent_from", next_reading_time.alias("silent_until")
        )
        .filter(gap_micros > duration_micros(gap_threshold))
        .withColumn("silent_hours", gap_micros / duration_micros(HOUR))
    )


def hourly_gap_fill(readings: DataFrame, max_hours_apart: int = 6) -> DataFrame:
    """Return an hourly temperature series per device, with short gaps filled by linear interpolation."""
    hourly_means = (
        readings.filter(all_not_null("device_name", "temperature"))
        .groupBy("device_name", time_bucket(HOUR).alias("hour"))
        .agg(F.avg("temperature").alias("mean"), F.count("*").alias("readings"))
    )
    device_window = Window.partitionBy("device_name").orderBy("hour")
    micros_to_next = F.unix_micros(F.lead("hour").over(device_window)) - F.unix_micros(
        "hour"
    )
    hours_to_next = F.col("apart")
    hour_offset = F.col("step")
    hours_to_emit = F.when(hours_to_next <= max_hours_apart, hours_to_next).otherwise(1)
    is_interpolated = hour_offset > 0
    return (
        hourly_means.withColumns(
            {
                "apart": (micros_to_next / duration_micros(HOUR)).cast("bigint"),
                "rise": F.lead("mean").over(device_window) - F.col("mean"),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_emit - 1)))
        .select(
            "device_name",
            F.timestamp_micros(
                F.unix_micros("hour") + hour_offset * duration_micros(HOUR)
            ).alias("hour"),
            (
                F.col("mean")
                + F.when(
                    is_interpolated, F.col("rise") * hour_offset / hours_to_next
                ).otherwise(0)
            ).alias("avg_temperature"),
            F.when(is_interpolated, 0)
            .otherwise(F.col("readings"))
            .alias("reading_count"),
            is_interpolated.alias("filled"),
        )
    )


def frame_loss(readings: DataFrame) -> DataFrame:
    """Count received and lost frames per hardware unit and date, based on frame counter deltas.

    A delta of 0 is a duplicate, n > 0 means n - 1 lost frames, and a negative delta is a restart. Deltas are
    computed within each hour and then between hours, so no task sorts a high-volume unit's full history.
    """
    frames = (
        readings.filter(all_not_null("dev_eui", "frame_counter") & has_event_time())
        .select(
            "dev_eui", "time", F.col("frame_counter").cast("bigint").alias("counter")
        )
        .distinct()
        .withColumn("hour", time_bucket(HOUR))
    )
    hour_window = Window.partitionBy("dev_eui", "hour").orderBy("time", "counter")
    counter, delta = F.col("counter"), F.col("step")
    hourly_stats = (
        frames.withColumns(
            {
                "step": counter - F.lag("counter").over(hour_window),
                "following": F.lead("counter").over(hour_window),
            }
        )
        .groupBy("dev_eui", "hour")
        .agg(
            F.max(F.when(delta.isNull(), counter)).alias("first"),
            F.max(F.when(F.col("following").isNull(), counter)).alias("last"),
            *(
                F.sum(metric).alias(name)
                for name, metric in _counter_delta_metrics(delta).items()
            ),
        )
    )
    # A unit's first frame defaults to a delta of 1, so it counts as received with no loss.
    boundary_delta = F.col("first") - F.lag("last").over(
        Window.partitionBy("dev_eui").orderBy("hour")
    )
    return (
        hourly_stats.withColumn("step", F.coalesce(boundary_delta, F.lit(1)))
        .groupBy("dev_eui", utc_date("hour").alias("day"))
        .agg(
            *(
                F.sum(F.col(name) + metric).alias(name)
                for name, metric in _counter_delta_metrics(delta).items()
            )
        )
        .withColumn(
            "loss_rate", F.try_divide("lost", F.col("lost") + F.col("received"))
        )
    )


def _counter_delta_metrics(delta: Column) -> dict[str, Column]:
    return {
        "received": F.when(delta != 0, 1).otherwise(0),
        "lost": F.when(delta > 0, delta - 1).otherwise(0),
        "restarts": F.when(delta < 0, 1).otherwise(0),
    }
