"""Anomaly scoring and ranking of device-days for fault detection.

The readings are aggregated to a few features per device and day. A baseline is then fitted per device and place, so
that relocating a device is not flagged as a fault. It consists of each feature's median and spread, plus the
correlations between features. Days with no place, or at a place with too little history, fall back to the device-wide
baseline. A day's score is its Mahalanobis distance from the baseline, so both extreme values and unusual combinations
raise it. The windows that fit the baselines process one row per day, regardless of how many readings a device sends.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.clock import has_event_time, utc_date
from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import is_finite
from motelake.operators.ranking import with_global_rank
from motelake.session import checkpoint

# Lower bound on each feature's spread, so that noise on a stable device is not flagged as a fault.
_MIN_SPREAD = {
    "temperature_level": 1.0,
    "temperature_swing": 0.25,
    "humidity_level": 3.0,
    "battery_level": 20.0,
    "battery_dip": 15.0,
    "tilt": 2.0,
    "signal_strength": 2.0,
    "signal_noise": 1.0,
}
_FEATURES = tuple(_MIN_SPREAD)
# Temperature sensor resolution, added to the swing (daily range) to avoid log(0).
_SENSOR_STEP = 0.1
# Minimum number of temperature readings in a day for the swing to be meaningful.
_MIN_VALUES_FOR_SWING = 6
# Floor the baseline swing at half a degree; otherwise a sensor that was always stuck would look healthy.
_MIN_NORMAL_VALUES = {"temperature_swing": math.log(0.5 + _SENSOR_STEP)}
# Minimum number of days a device must spend at a place to get a place-specific baseline.
_MIN_DAYS_AT_PLACE = 3
# Days on either side in the battery's rolling median, which tracks both gradual drain and battery replacement.
_TREND_DAYS = 7
# Shrinkage prior for the correlations: this many pseudo-observations (days) with uncorrelated features.
_PRIOR_DAYS = 10
# Standardised features are clipped to this magnitude when estimating correlations, to limit the effect of faulty days.
_BASELINE_UPDATE_LIMIT = 2.5
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed data.
_MAD_TO_STDDEV = 1.4826


def compute_daily_features(readings: DataFrame) -> DataFrame:
    """Compute climate, battery, tilt and signal features per device and day. Unmeasured features are null."""
    temp_range = F.max("temperature") - F.min("temperature")
    features = {
        "temperature_level": F.avg("temperature"),
        # The log scale makes a stuck sensor deviate from a normal swing as much as a spike does.
        "temperature_swing": F.when(
            F.count("temperature") >= _MIN_VALUES_FOR_SWING,
            F.log(temp_range + _SENSOR_STEP),
        ),
        "humidity_level": F.avg("humidity"),
        "battery_level": F.avg("vdd"),
        "battery_dip": F.avg("vdd") - F.min("vdd"),
        "tilt": F.degrees(F.atan2(F.hypot(F.avg("x"), F.avg("y")), F.avg("z"))),
        "signal_strength": F.avg("rssi"),
        "signal_noise": F.avg("lora_snr"),
    }
    trend_window = (
        Window.partitionBy("device_name")
        .orderBy("day")
        .rowsBetween(-_TREND_DAYS, _TREND_DAYS)
    )
    return (
        readings.where(all_not_null("device_name") & has_event_time())
        .groupBy("device_name", utc_date().alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.max(F.when(all_not_null("dev_place"), F.xxhash64("dev_place"))).alias(
                "place_id"
            ),
            *(column.alias(name) for name, column in features.items()),
        )
        .withColumns({name: F.when(is_finite(name), F.col(name)) for name in features})
        .withColumn(
            "battery_level",
            F.col("battery_level")
            - F.percentile("battery_level", 0.5).over(trend_window),
        )
    )


def fault_scores(readings: DataFrame) -> DataFrame:
    """Return each device-day with its ``fault_score``, top contributing feature (``main_cause``) and ``fault_rank``.

    Rank 1 is the most anomalous device-day in the network. A typical day scores about 1 to 4.
    """
    contributions = F.col("shares")
    max_contribution = F.array_max("shares")
    top_feature = F.element_at(
        F.lit(list(_FEATURES)),
        F.array_position(contributions, max_contribution).cast("int"),
    )
    scores = _with_feature_contributions(
        _standardise_features(compute_daily_features(readings))
    ).select(
        "device_name",
        "day",
        "readings",
        F.sqrt(F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "fault_score"
        ),
        F.when(max_contribution > 0, top_feature).alias("main_cause"),
    )
    order = [F.desc("fault_score"), F.col("device_name"), F.col("day")]
    return with_global_rank(checkpoint(scores), order, "fault_rank")


def _standardise_features(daily_features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score, using the median and spread of the day's baseline."""
    windows = {
        "device": Window.partitionBy("device_name"),
        "place": Window.partitionBy("device_name", "place_id"),
    }
    medians = {
        f"{scope}_{name}": F.median(name).over(windows[scope])
        for scope in windows
        for name in _FEATURES
    }

    def robust_z_score(name: str, scope: str) -> Column:
        value = F.col(name)
        median = F.col(f"{scope}_{name}")
        spread = _MAD_TO_STDDEV * F.median(F.abs(value - median)).over(windows[scope])
        baseline = F.greatest(median, F.lit(_MIN_NORMAL_VALUES.get(name)))
        return (value - baseline) / F.greatest(spread, F.lit(_MIN_SPREAD[name]))

    has_place_baseline = (
        F.count("place_id").over(windows["place"]) >= _MIN_DAYS_AT_PLACE
    )
    z_scores = {
        name: F.when(has_place_baseline, robust_z_score(name, "place")).otherwise(
            robust_z_score(name, "device")
        )
        for name in _FEATURES
    }
    return daily_features.withColumns(medians).withColumns(z_scores).drop(*medians)


def _with_feature_contributions(daily_features: DataFrame) -> DataFrame:
    """Add ``shares``, each standardised feature's contribution to the day's squared Mahalanobis distance."""
    num_features = len(_FEATURES)

    # Nested so that it is pickled by value and executors do not need this package installed.
    @F.pandas_udf("array<double>")
    def compute_contributions(
        values: pd.Series, cross_products: pd.Series
    ) -> pd.Series:
        z_scores = np.stack(values).astype(float)
        is_present = ~np.isnan(z_scores)
        z_scores = np.nan_to_num(z_scores)
        rows, columns = np.triu_indices(num_features)
        moments = np.empty((len(z_scores), num_features, num_features))
        moments[:, rows, columns] = moments[:, columns, rows] = np.stack(
            cross_products
        ) + _PRIOR_DAYS * (rows == columns)
        scale = np.sqrt(moments.diagonal(axis1=1, axis2=2))
        correlation = moments / scale[:, :, None] / scale[:, None, :]
        # Treat missing features as uncorrelated, so that a day is scored only on the features it has.
        correlation = np.where(
            is_present[:, :, None] & is_present[:, None, :],
            correlation,
            np.eye(num_features),
        )
        return pd.Series(
            list(z_scores * np.linalg.solve(correlation, z_scores[:, :, None])[:, :, 0])
        )

    clipped_exprs = [
        f"greatest(least(coalesce({name}, 0), {_BASELINE_UPDATE_LIMIT}), -{_BASELINE_UPDATE_LIMIT})"
        for name in _FEATURES
    ]
    pairs = combinations_with_replacement(clipped_exprs, 2)
    sum_exprs = (
        f"sum({a} * {b}) OVER (PARTITION BY device_name, place_id)" for a, b in pairs
    )
    return daily_features.withColumn(
        "shares",
        compute_contributions(
            F.array(*_FEATURES), F.expr(f"array({', '.join(sum_exprs)})")
        ),
    )
