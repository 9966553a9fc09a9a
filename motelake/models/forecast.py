"""Hourly temperature forecast per device for the next 24 hours.

The seasonal estimate for an hour is the median of the same hour over the last few days. The residual of the
device's most recent hours against that estimate is carried forward with exponential decay. Medians are used
throughout for robustness to outliers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import (
    DAY,
    HOUR,
    as_utc,
    in_time_range,
    duration_micros,
    to_epoch_micros,
)
from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import is_finite
from motelake.operators.ranking import exact_median, median_value

_HOURS_PER_DAY = 24
# Number of most recent observed hours used to estimate the current residual.
_RECENT_HOURS = 3


def forecast_temperature(
    readings: DataFrame, origin: datetime, history_days: int = 3, decay: float = 0.95
) -> DataFrame:
    """Forecast 24 hours from ``origin`` for each device that reported a temperature in the preceding day.

    Returns ``forecast_temp`` and two naive baselines: ``flat_temp``, the preceding day's mean, and ``repeat_temp``,
    that day's median for the same hour. ``decay`` is the fraction of the current residual retained each hour.
    """
    origin = as_utc(origin)
    slot = F.col("slot")
    seasonal_median = F.col("usual")
    last_day_median = F.col("yesterday")
    residual = F.when(
        last_day_median.isNotNull(),
        F.struct(slot, (last_day_median - seasonal_median).alias("difference")),
    )
    residuals_latest_first = F.sort_array(F.collect_list(residual), asc=False)
    device_profiles = (
        _build_hourly_profile(readings, origin, history_days)
        .groupBy("device_name")
        .agg(
            F.try_divide(F.sum("total"), F.sum("values")).alias("flat_temp"),
            F.map_from_entries(
                F.collect_list(
                    F.struct(slot, F.struct(seasonal_median, last_day_median))
                )
            ).alias("slots"),
            _array_median(
                F.slice(residuals_latest_first["difference"], 1, _RECENT_HOURS)
            ).alias("difference"),
        )
        .filter(all_not_null("flat_temp"))
    )

    def lookup_slot(offset: int) -> Column:
        return F.try_element_at("slots", F.pmod(slot + offset, _HOURS_PER_DAY))

    # Interpolate missing hours: a device that reports every two hours has no history for the hours in between.
    expected = F.coalesce(
        lookup_slot(0)["usual"],
        (lookup_slot(-1)["usual"] + lookup_slot(1)["usual"]) / 2,
        "flat_temp",
    )
    return device_profiles.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
    ).select(
        "device_name",
        _hour_start(origin, slot).alias("hour"),
        (expected + F.col("difference") * F.pow(decay, slot + 1)).alias(
            "forecast_temp"
        ),
        "flat_temp",
        F.coalesce(lookup_slot(0)["yesterday"], "flat_temp").alias("repeat_temp"),
    )


def with_actuals(
    forecast: DataFrame, actuals: DataFrame, origin: datetime
) -> DataFrame:
    """Add ``actual_temp``, the hourly median temperature in ``actuals``, or null for hours without readings."""
    origin = as_utc(origin)
    actuals_with_hour = actuals.filter(
        in_time_range("time", origin, origin + DAY)
    ).withColumn("hour", _hour_start(origin, _hours_since(origin)))
    keys = ["device_name", "hour"]
    return forecast.join(
        exact_median(actuals_with_hour, keys, "temperature", "actual_temp"),
        keys,
        "left",
    )


def forecast_errors(forecast_with_actuals: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and both baselines over the hours with actuals."""
    return forecast_with_actuals.agg(
        F.count("actual_temp").alias("measured_hours"),
        *(
            F.avg(F.abs(F.col(f"{name}_temp") - F.col("actual_temp"))).alias(
                f"{name}_error"
            )
            for name in ("forecast", "flat", "repeat")
        ),
    )


def _build_hourly_profile(
    readings: DataFrame, origin: datetime, history_days: int
) -> DataFrame:
    """Aggregate the history per device and hour of the day.

    Returns the median across days (``usual``) and the last day's median (``yesterday``), sum and count.
    """
    keys = ["device_name", "hours_since"]
    history = readings.filter(
        in_time_range("time", origin - history_days * DAY, origin)
    )
    hourly_stats = (
        history.filter(all_not_null("device_name") & is_finite("temperature"))
        .groupBy(
            "device_name", _hours_since(origin).alias("hours_since"), "temperature"
        )
        .agg(F.count("*").alias("values"))
        .withColumn("middle", median_value(keys, "temperature", "values"))
        .groupBy(*keys)
        .agg(
            F.avg("middle").alias("median"),
            F.sum(F.col("temperature") * F.col("values")).alias("total"),
            F.sum("values").alias("values"),
        )
    )

    def last_day_value(column: str) -> Column:
        return F.max(F.when(F.col("hours_since") >= -_HOURS_PER_DAY, F.col(column)))

    return hourly_stats.groupBy(
        "device_name", F.pmod("hours_since", _HOURS_PER_DAY).alias("slot")
    ).agg(
        F.median("median").alias("usual"),
        last_day_value("median").alias("yesterday"),
        last_day_value("total").alias("total"),
        last_day_value("values").alias("values"),
    )


def _hours_since(origin: datetime) -> Column:
    return F.floor(
        (F.unix_micros("time") - to_epoch_micros(origin)) / duration_micros(HOUR)
    ).cast("int")


def _hour_start(origin: datetime, hours_since: Column) -> Column:
    return F.timestamp_micros(
        to_epoch_micros(origin) + hours_since * duration_micros(HOUR)
    )


def _array_median(values: Column) -> Column:
    """Return the median of a small array column."""
    sorted_values = F.sort_array(values)
    last_index = F.size(values) - 1
    return (
        F.get(sorted_values, F.floor(last_index / 2).cast("int"))
        + F.get(sorted_values, F.ceil(last_index / 2).cast("int"))
    ) / 2
