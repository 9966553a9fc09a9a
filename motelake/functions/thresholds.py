"""Battery, signal quality and motion thresholds shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Battery status is Good above the first threshold, Fair above the second and Low otherwise.
GOOD_BATTERY_MV = 3500
FAIR_BATTERY_MV = 3200

# A signal is poor if it is below either threshold.
POOR_RSSI_DBM = -100
POOR_SNR_DB = 0

# Motion counts above these thresholds indicate any motion and strong motion, respectively.
ANY_MOTION_THRESHOLD = 0
STRONG_MOTION_THRESHOLD = 50


def battery_band(
    millivolts: Column, good: int = GOOD_BATTERY_MV, fair: int = FAIR_BATTERY_MV
) -> Column:
    """Classify a battery voltage as ``Good``, ``Fair`` or ``Low``. A null voltage returns null."""
    return (
        F.when(millivolts > good, "Good")
        .when(millivolts > fair, "Fair")
        .when(millivolts <= fair, "Low")
    )


def is_poor_signal(
    min_rssi: int = POOR_RSSI_DBM, min_snr: float = POOR_SNR_DB
) -> Column:
    """Return whether a reading's RSSI or SNR is below its threshold."""
    return (F.col("rssi") < min_rssi) | (F.col("lora_snr") < min_snr)


def is_motion(threshold: int = ANY_MOTION_THRESHOLD) -> Column:
    """Return whether a reading's motion count is above ``threshold``."""
    return F.col("acc_motion") > threshold
