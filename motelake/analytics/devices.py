"""Device status analytics: battery, motion and overall health."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.analytics.climate import aggregate_by_period
from motelake.functions.clock import DAY, WEEK, as_utc, in_lookback_window
from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import percentage, integer_mean
from motelake.functions.ordering import (
    ascending_order,
    descending_order,
    latest_first_order,
)
from motelake.functions.thresholds import (
    ANY_MOTION_THRESHOLD,
    FAIR_BATTERY_MV,
    GOOD_BATTERY_MV,
    STRONG_MOTION_THRESHOLD,
    battery_band,
    is_motion,
    is_poor_signal,
)

_DEVICE_PLACE_KEYS = ("device_name", "dev_place")


def battery_status(
    readings: DataFrame,
    good: int = GOOD_BATTERY_MV,
    fair: int = FAIR_BATTERY_MV,
    basis: Literal["peak", "latest"] = "peak",
) -> DataFrame:
    """Classify the battery level per device and place, lowest voltage first.

    The ``peak`` basis uses the all-time maximum voltage, which is unaffected by transient drops. ``latest``
    uses the most recent voltage.
    """
    if basis not in ("peak", "latest"):
        raise ValueError(f"basis must be 'peak' or 'latest', not {basis!r}.")
    voltage = F.max("vdd") if basis == "peak" else _latest_voltage()
    return (
        _filter_has_voltage(readings)
        .groupBy(*_DEVICE_PLACE_KEYS)
        .agg(F.max("time").alias("last_reading"), voltage.alias("current_battery_mv"))
        .withColumn(
            "battery_status", battery_band(F.col("current_battery_mv"), good, fair)
        )
        .orderBy(ascending_order("current_battery_mv", *_DEVICE_PLACE_KEYS))
    )


def battery_summary(readings: DataFrame) -> DataFrame:
    """Return the peak (``last_battery_mv``) and mean voltage per device and place, lowest peak first."""
    return (
        _filter_has_voltage(readings)
        .groupBy(*_DEVICE_PLACE_KEYS)
        .agg(
            F.max("time").alias("last_reading"),
            F.max("vdd").alias("last_battery_mv"),
            integer_mean("vdd").alias("avg_battery_mv"),
        )
        .orderBy(ascending_order("last_battery_mv", *_DEVICE_PLACE_KEYS))
    )


def daily_battery(readings: DataFrame) -> DataFrame:
    """Return the mean voltage per day and device, newest first."""
    agg_exprs = [integer_mean("vdd").alias("avg_battery_mv")]
    return aggregate_by_period(
        _filter_has_voltage(readings), "day", DAY, ["device_name"], agg_exprs
    )


def motion_summary(
    readings: DataFrame, threshold: int = ANY_MOTION_THRESHOLD
) -> DataFrame:
    """Return the count and percentage of readings with motion per device and place, highest count first."""
    return (
        readings.groupBy(*_DEVICE_PLACE_KEYS)
        .agg(
            F.count_if(is_motion(threshold)).alias("motion_events"),
            F.count("*").alias("total_readings"),
        )
        .withColumn(
            "motion_percentage",
            percentage(F.col("motion_events"), F.col("total_readings")),
        )
        .orderBy(descending_order("motion_events", *_DEVICE_PLACE_KEYS))
    )


def recent_motion(
    readings: DataFrame, threshold: int = STRONG_MOTION_THRESHOLD, limit: int = 20
) -> DataFrame:
    """Return the most recent strong motion events with their acceleration values."""
    events = readings.filter(is_motion(threshold)).select(
        "time", *_DEVICE_PLACE_KEYS, "acc_motion", "x", "y", "z"
    )
    return events.orderBy(latest_first_order(events.columns)).limit(limit)


def device_health_board(
    readings: DataFrame,
    as_of: datetime | None = None,
    inactivity_threshold: timedelta = DAY,
) -> DataFrame:
    """Return one row per device with its liveness, latest battery level and health metrics for the past week."""
    as_of = as_utc(as_of)
    in_past_week = in_lookback_window(WEEK, as_of)
    return (
        readings.filter(all_not_null("device_name"))
        .groupBy("device_name")
        .agg(
            F.max("time").alias("last_seen"),
            (F.max("time") <= as_of - inactivity_threshold).alias("silent"),
            _latest_voltage().alias("battery_mv"),
            battery_band(_latest_voltage()).alias("battery_status"),
            F.count_if(in_past_week).alias("week_readings"),
            F.count_if(in_past_week & is_poor_signal()).alias("week_poor_signal"),
            F.count_if(in_past_week & is_motion()).alias("week_motion"),
            F.count_if(in_past_week & F.col("temperature").isNull()).alias(
                "week_missing_temp"
            ),
        )
    )


def _filter_has_voltage(readings: DataFrame) -> DataFrame:
    return readings.filter(all_not_null("vdd"))


def _latest_voltage() -> Column:
    """Return an aggregate expression for the latest non-null voltage, breaking ties by lowest voltage.

    Time and voltage are packed into one numeric key because a struct would force sort instead of hash aggregation.
    """
    return F.max_by(
        "vdd", F.unix_micros("time").cast("decimal(19,0)") * 2**32 - F.col("vdd")
    )
