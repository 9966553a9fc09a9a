"""Radio signal quality per device, gateway and link."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import correlation, rounded_mean, has_multiple_values
from motelake.functions.ordering import descending_order, latest_first_order
from motelake.functions.thresholds import POOR_RSSI_DBM, POOR_SNR_DB, is_poor_signal
from motelake.operators.joins import as_of_join
from motelake.operators.layout import skew_safe_sort

_SIGNAL_METRICS = ("rssi", "lora_snr")
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def signal_by_device(readings: DataFrame) -> DataFrame:
    """Return the arithmetic mean of RSSI and SNR in decibels per device and location, highest RSSI first."""
    return (
        readings.filter(all_not_null("rssi"))
        .groupBy("device_name", "dev_place")
        .agg(
            rounded_mean("rssi", 1).alias("avg_rssi"),
            rounded_mean("lora_snr", 1).alias("avg_snr"),
            F.count("*").alias("readings"),
        )
        .orderBy(descending_order("avg_rssi", "device_name", "dev_place"))
    )


def poor_signal(
    readings: DataFrame, rssi: int = POOR_RSSI_DBM, snr: float = POOR_SNR_DB
) -> DataFrame:
    """Return readings whose RSSI or SNR is below its threshold, latest first."""
    poor_df = readings.filter(is_poor_signal(rssi, snr)).select(
        "time", "device_name", "dev_place", *_SIGNAL_METRICS
    )
    return skew_safe_sort(poor_df, latest_first_order(poor_df.columns))


def signal_percentiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of RSSI and SNR per gateway.

    Each task shuffles a bounded-size sketch per gateway, so high-volume gateways do not cause skew.
    """
    quantiles = list(_PERCENTILES.values())
    summaries = [
        F.struct(
            F.lit(metric).alias("measure"),
            F.count(metric).alias("readings"),
            F.percentile_approx(
                F.col(metric).cast("double"), quantiles, round(1 / rank_error)
            ).alias("levels"),
        )
        for metric in _SIGNAL_METRICS
    ]
    return (
        readings.groupBy("gateway_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("gateway_id", F.inline("summaries"))
        .filter(F.col("readings") > 0)
        .withColumns(
            {name: F.col("levels")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("levels")
    )


def signal_weather_corr(
    readings: DataFrame, weather: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Return each link's mean RSSI in dry and wet weather and its correlation with the rain rate.

    Each reading is as-of joined to the latest rain observation within ``max_age``.
    """
    # Averaging identical rates could add floating-point error that makes a constant rain rate appear to vary.
    rain_rate = F.when(has_multiple_values("rain_rate"), F.avg("rain_rate")).otherwise(
        F.min("rain_rate")
    )
    rain_df = (
        weather.filter(all_not_null("rain_rate"))
        .groupBy("observed_at")
        .agg(rain_rate.alias("rain"))
    )
    signal_df = readings.filter(all_not_null("device_name", "gateway_id", "rssi"))
    return (
        as_of_join(signal_df, rain_df, "time", "observed_at", max_age)
        .groupBy("device_name", "gateway_id")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.when(F.col("rain") <= 0, F.col("rssi"))).alias("dry_rssi"),
            F.avg(F.when(F.col("rain") > 0, F.col("rssi"))).alias("wet_rssi"),
            correlation("rssi", "rain").alias("rain_correlation"),
        )
    )
