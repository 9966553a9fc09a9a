"""Analytics for radio link trials, in which an endpoint sends each counter value once per test setting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.clock import hour_of_day, parse_instant
from motelake.functions.nulls import all_not_null
from motelake.operators.layout import with_pushdown_barrier
from motelake.operators.ranking import median_value


def delivery_ratio(records: DataFrame) -> DataFrame:
    """Compute the ratio of received to transmitted messages per trial, endpoint and setting.

    The transmitted count is inferred from the range of counter values received across all settings of the trial.
    """
    setting_stats = (
        records.filter(all_not_null("addr", "fcount", "test"))
        .groupBy("log_file", "addr", "test")
        .agg(
            F.min("freq").alias("freq"),
            F.min("sf").alias("sf"),
            F.min("fcount").cast("bigint").alias("lowest"),
            F.max("fcount").cast("bigint").alias("highest"),
            F.count_distinct("fcount").alias("received"),
        )
    )
    trial_window = Window.partitionBy("log_file", "addr")
    transmitted = (
        F.max("highest").over(trial_window) - F.min("lowest").over(trial_window) + 1
    )
    return setting_stats.select(
        "log_file",
        "addr",
        "test",
        "freq",
        "sf",
        transmitted.alias("transmitted"),
        "received",
    ).withColumn("delivery_ratio", F.col("received") / F.col("transmitted"))


def build_channel_profile(records: DataFrame) -> DataFrame:
    """Compute link quality per channel, spreading factor and hour of day to reveal daytime interference.

    Records are pre-aggregated into a histogram of integer ``snr`` values (dB), which gives the means and exact median.
    """
    keys = ["freq", "sf", "hour_of_day"]
    snr_histogram = (
        records.withColumn(
            "time",
            with_pushdown_barrier(parse_instant(F.col("timestamp"), require_time=True)),
        )
        .filter(all_not_null("time"))
        .groupBy("freq", "sf", hour_of_day().alias("hour_of_day"), "snr")
        .agg(
            F.count("*").alias("records"),
            F.count("snr").alias("with_snr"),
            F.count("rssi").alias("with_rssi"),
            F.sum("rssi").alias("rssi_sum"),
        )
    )
    return (
        snr_histogram.withColumn("middle", median_value(keys, "snr", "with_snr"))
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("records"),
            F.try_divide(F.sum("rssi_sum"), F.sum("with_rssi")).alias("avg_rssi"),
            F.try_divide(
                F.sum(F.col("snr") * F.col("with_snr")), F.sum("with_snr")
            ).alias("avg_snr"),
            F.avg("middle").alias("median_snr"),
        )
    )
