"""Temperature and humidity analytics by place, device and time period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    WEEK,
    time_bucket,
    in_lookback_window,
)
from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import (
    correlation,
    avg_min_max,
    round_half_up,
    rounded_mean,
    integer_mean,
)
from motelake.functions.ordering import descending_order, latest_first_order
from motelake.operators.layout import skew_safe_sort
from motelake.operators.outliers import compute_baselines, find_outliers

# Anomaly threshold, in standard deviations from the device's mean temperature.
ANOMALY_DEVIATIONS = 2.0


def temperature_by_place(readings: DataFrame) -> DataFrame:
    """Return temperature statistics per place, highest mean first."""
    return (
        _filter_not_null(readings, "temperature")
        .groupBy("dev_place")
        .agg(
            F.count("*").alias("readings"),
            *avg_min_max("temperature", "temp", 2),
            round_half_up(F.stddev_samp("temperature"), 2).alias("std_dev"),
        )
        .orderBy(descending_order("avg_temp", "dev_place"))
    )


def humidity_by_place(readings: DataFrame) -> DataFrame:
    """Return the mean, min and max humidity per place, highest mean first."""
    return (
        _filter_not_null(readings, "humidity")
        .groupBy("dev_place")
        .agg(*avg_min_max("humidity", "humidity", 1))
        .orderBy(descending_order("avg_humidity", "dev_place"))
    )


def daily_temperature(readings: DataFrame) -> DataFrame:
    """Return the mean, min and max temperature per day and place, newest first."""
    agg_exprs = avg_min_max("temperature", "temp", 2)
    return aggregate_by_period(
        _filter_not_null(readings, "temperature"), "day", DAY, ["dev_place"], agg_exprs
    )


def daily_humidity(readings: DataFrame) -> DataFrame:
    """Return the mean humidity per day and place, newest first."""
    return aggregate_by_period(
        _filter_not_null(readings, "humidity"),
        "day",
        DAY,
        ["dev_place"],
        [_avg_humidity()],
    )


def daily_climate(readings: DataFrame) -> DataFrame:
    """Return the mean temperature and humidity per day and place, newest first."""
    return aggregate_by_period(
        readings, "day", DAY, ["dev_place"], [_avg_temp(decimals=1), _avg_humidity()]
    )


def hourly_temperature(
    readings: DataFrame, as_of: datetime | None = None, span: timedelta = DAY
) -> DataFrame:
    """Return the mean temperature per hour and device since ``as_of - span``. The oldest hour may be partial."""
    recent = _filter_not_null(readings, "temperature").filter(
        in_lookback_window(span, as_of)
    )
    return aggregate_by_period(recent, "hour", HOUR, ["device_name"], [_avg_temp()])


def quarter_hour_summary(
    readings: DataFrame, as_of: datetime | None = None, span: timedelta = DAY
) -> DataFrame:
    """Return climate means and reading counts per 15 minutes and device since ``as_of - span``, newest first."""
    agg_exprs = [_avg_temp(), _avg_humidity(), F.count("*").alias("reading_count")]
    return aggregate_by_period(
        readings.filter(in_lookback_window(span, as_of)),
        "interval_start",
        QUARTER_HOUR,
        ["device_name"],
        agg_exprs,
    )


def weekly_summary(readings: DataFrame) -> DataFrame:
    """Return climate means and reading counts per week (starting Monday) and place, newest first."""
    agg_exprs = [_avg_temp(), _avg_humidity(), F.count("*").alias("readings")]
    return aggregate_by_period(readings, "week", WEEK, ["dev_place"], agg_exprs)


def daily_summary(readings: DataFrame) -> DataFrame:
    """Return reading counts, climate statistics and mean battery voltage per day, device and place.

    Computed from raw readings: hourly means cannot be re-aggregated because their row counts include nulls.
    """
    return readings.groupBy(
        time_bucket(DAY).alias("day"), "device_name", "dev_place"
    ).agg(
        F.count("*").alias("reading_count"),
        *avg_min_max("temperature", "temp", 2),
        _avg_humidity(),
        integer_mean("vdd").alias("avg_battery_mv"),
    )


def moving_average(readings: DataFrame, days: int = 7) -> DataFrame:
    """Return each device's daily mean temperature and its moving average over the last ``days`` days with data."""
    daily_means = (
        _filter_not_null(readings, "temperature")
        .groupBy(time_bucket(DAY).alias("day"), "device_name")
        .agg(F.avg("temperature").alias("mean"))
    )
    trailing_window = (
        Window.partitionBy("device_name")
        .orderBy("day")
        .rowsBetween(1 - days, Window.currentRow)
    )
    return daily_means.select(
        "day",
        "device_name",
        round_half_up(F.col("mean"), 2).alias("daily_avg_temp"),
        round_half_up(F.avg("mean").over(trailing_window), 2).alias(
            f"moving_avg_{days}day"
        ),
    ).orderBy(descending_order("day", "device_name"))


def temperature_extremes(readings: DataFrame) -> DataFrame:
    """Return all readings at the maximum or minimum temperature, including ties, highest first."""
    max_temp = readings.agg(F.max("temperature")).scalar()
    min_temp = readings.agg(F.min("temperature")).scalar()
    projected = readings.select("time", "device_name", "dev_place", "temperature")
    extremes = projected.filter(
        (F.col("temperature") == max_temp) | (F.col("temperature") == min_temp)
    )
    return skew_safe_sort(
        extremes,
        descending_order("temperature", "time", "device_name", "dev_place"),
        rare=True,
    )


def temperature_anomalies(
    readings: DataFrame, deviations: float = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Return outliers from each device's all-time mean temperature, newest first. Zero-variance devices have none."""
    projected = readings.select("time", "device_name", "dev_place", "temperature")
    anomalies = find_temperature_anomalies(
        projected, temperature_baselines(readings), deviations
    )
    return skew_safe_sort(anomalies, latest_first_order(projected.columns), rare=True)


def temperature_baselines(readings: DataFrame) -> DataFrame:
    """Return the temperature ``mean`` and ``deviation`` for each device with non-zero variance."""
    return compute_baselines(readings, ["device_name"], "temperature")


def find_temperature_anomalies(
    readings: DataFrame, baselines: DataFrame, deviations: float = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Return outliers from each device's baseline, with ``mean_temp`` and ``std_deviations`` columns added."""
    return find_outliers(
        readings, baselines, ["device_name"], "temperature", deviations
    ).select(
        *readings.columns,
        F.col("mean").alias("mean_temp"),
        F.col("distance").alias("std_deviations"),
    )


def temperature_humidity_corr(readings: DataFrame) -> DataFrame:
    """Return the correlation between temperature and humidity per place, or null if either is constant."""
    return (
        _filter_not_null(readings, "temperature", "humidity")
        .groupBy("dev_place")
        .agg(
            round_half_up(correlation("temperature", "humidity"), 3).alias(
                "temp_humidity_correlation"
            ),
            F.count("*").alias("sample_size"),
        )
    )


def aggregate_by_period(
    readings: DataFrame,
    period_col: str,
    bucket_width: timedelta,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` grouped by time bucket (aliased as ``period_col``) and ``keys``, newest bucket first."""
    grouped = readings.groupBy(time_bucket(bucket_width).alias(period_col), *keys)
    return grouped.agg(*agg_exprs).orderBy(descending_order(period_col, *keys))


def _filter_not_null(readings: DataFrame, *columns: str) -> DataFrame:
    return readings.filter(all_not_null(*columns))


def _avg_temp(decimals: int = 2) -> Column:
    return rounded_mean("temperature", decimals).alias("avg_temp")


def _avg_humidity() -> Column:
    return rounded_mean("humidity", 1).alias("avg_humidity")
