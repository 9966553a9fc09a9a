"""Least-squares linear regression per hardware unit and per gateway, using partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import has_event_time, utc_date
from motelake.functions.geo import haversine_distance_m
from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import has_multiple_values
from motelake.functions.thresholds import FAIR_BATTERY_MV
from motelake.operators.layout import with_pushdown_barrier

# A battery that loses less than this per day is not expected to run low.
_MIN_DRAIN_MV = 0.01
# Distances outside this range indicate missing or invalid coordinates.
_VALID_DISTANCE_RANGE_KM = (0.01, 50.0)
# Minimum ratio between the largest and smallest distance required to fit a slope.
_MIN_DISTANCE_RATIO = 1.1


def battery_life_forecast(
    readings: DataFrame, low_mv: int = FAIR_BATTERY_MV, min_days: int = 3
) -> DataFrame:
    """Estimate each hardware unit's battery drain rate and the days from its last reading until it reaches ``low_mv``.

    The regression is fitted to daily means, so every day has equal weight regardless of its number of frames.
    """
    daily_means = (
        readings.filter(all_not_null("dev_eui", "vdd") & has_event_time())
        .groupBy("dev_eui", utc_date().alias("day"))
        .agg(F.avg("vdd").alias("mv"))
        .withColumn("day_number", F.unix_date("day"))
    )
    slope = F.when(
        has_multiple_values("mv"), F.regr_slope("mv", "day_number")
    ).otherwise(0.0)
    drain_rate = -F.col("mv_per_day")
    return (
        daily_means.groupBy("dev_eui")
        .agg(
            F.count("*").alias("days"),
            F.max("day").alias("last_day"),
            slope.alias("mv_per_day"),
            (F.avg("mv") + slope * (F.max("day_number") - F.avg("day_number"))).alias(
                "fitted_mv"
            ),
        )
        .filter(F.col("days") >= min_days)
        .withColumn(
            "days_to_low",
            F.when(
                drain_rate >= _MIN_DRAIN_MV,
                F.greatest(F.col("fitted_mv") - low_mv, F.lit(0.0)) / drain_rate,
            ),
        )
    )


def path_loss_model(readings: DataFrame, min_samples: int = 10) -> DataFrame:
    """Fit ``rssi = rssi_at_1km - 10 * loss_exponent * log10(km)`` for each gateway and report the fit's ``rmse``."""
    distance_km = (
        haversine_distance_m(
            "dev_latitude", "dev_longitude", "gateway_latitude", "gateway_longitude"
        )
        / 1000
    )
    samples = (
        readings.filter(all_not_null("gateway_id", "rssi"))
        .select("gateway_id", "rssi", with_pushdown_barrier(distance_km).alias("km"))
        .filter(F.col("km").between(*_VALID_DISTANCE_RANGE_KM))
        .withColumn("decades", F.log10("km"))
    )
    slope = F.try_divide(F.covar_pop("rssi", "decades"), F.var_pop("decades"))
    residual_variance = F.var_pop("rssi") - slope * F.covar_pop("rssi", "decades")
    return (
        samples.groupBy("gateway_id")
        .agg(
            F.count("*").alias("samples"),
            (F.avg("rssi") - slope * F.avg("decades")).alias("rssi_at_1km"),
            (0.0 - slope / 10).alias("loss_exponent"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
            (F.max("km") >= _MIN_DISTANCE_RATIO * F.min("km")).alias("has_range"),
        )
        .filter((F.col("samples") >= min_samples) & F.col("has_range"))
        .drop("has_range")
    )
