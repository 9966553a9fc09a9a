"""Predict the probability of a poor reception without using the reading's own signal values.

The model is the historical poor-reception rate at four levels of granularity: overall, per device, per link, and
per link, place and data rate. Each level's rate is shrunk towards its parent level's estimate, more strongly when
it has few readings. An unseen link therefore falls back to its device's risk, and an unseen device to the overall
risk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.thresholds import is_poor_signal
from motelake.operators.joins import null_safe_join, sized_lookup
from motelake.schema import BIGINT, INT, STRING, make_schema
from motelake.store import SensorStore, Table

MODEL_TABLE = "signal_risk_model"
MODEL_SCHEMA = make_schema(
    device_name=STRING,
    gateway_id=STRING,
    dev_place=STRING,
    data_rate=INT,
    depth=INT,
    seen=BIGINT,
    poor=BIGINT,
)

_FEATURES = ("device_name", "gateway_id", "dev_place", "data_rate")
# Each level is identified by its depth: the number of leading features it groups by.
_OVERALL, _DEVICE, _LINK, _SETTING = 0, 1, 2, 4


def fit_risk_model(store: SensorStore, history: DataFrame | None = None) -> Table:
    """Count total and poor receptions at each level and overwrite the model table with the result.

    ``history`` defaults to the stored readings.
    """
    readings = store.readings.read() if history is None else history
    leaf_counts = readings.groupBy(*_FEATURES).agg(
        F.count("*").alias("seen"), F.count_if(is_poor_signal()).alias("poor")
    )
    grouping_sets = [
        list(_FEATURES[:depth]) for depth in (_OVERALL, _DEVICE, _LINK, _SETTING)
    ]
    counts = leaf_counts.groupingSets(grouping_sets, *_FEATURES).agg(
        (len(_FEATURES) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("seen").alias("seen"),
        F.sum("poor").alias("poor"),
    )
    model = store.side_table(MODEL_TABLE, MODEL_SCHEMA)
    model.overwrite(counts)
    return model


def score_risk(
    model: Table, readings: DataFrame, prior_weight: float = 2.0
) -> DataFrame:
    """Add ``risk`` and, for comparison, ``baseline_risk``, the unsmoothed poor-reception rate of the reading's link.

    ``prior_weight`` is the pseudo-count, in readings, given to the parent level's estimate.
    """
    counts = sized_lookup(model.read())
    overall_rate = (
        counts.filter(F.col("depth") == _OVERALL)
        .agg(F.try_divide(F.sum("poor"), F.sum("seen")))
        .first()[0]
    )
    scored = readings.withColumns(
        dict.fromkeys(
            ("risk", "baseline_risk"),
            F.lit(0.5 if overall_rate is None else overall_rate),
        )
    )
    total_count = F.col("seen")
    poor_count = F.col("poor")
    for depth in (_DEVICE, _LINK, _SETTING):
        join_keys = _FEATURES[:depth]
        estimates = {
            "risk": F.coalesce(
                (poor_count + prior_weight * F.col("risk"))
                / (total_count + prior_weight),
                "risk",
            )
        }
        if depth == _LINK:
            estimates["baseline_risk"] = F.coalesce(
                poor_count / total_count, "baseline_risk"
            )
        level_counts = counts.filter(F.col("depth") == depth).select(
            *join_keys, "seen", "poor"
        )
        scored = (
            null_safe_join(scored, level_counts, join_keys, "left")
            .withColumns(estimates)
            .drop("seen", "poor")
        )
    return scored


def is_poor_reception() -> Column:
    """Return whether a reception was poor, treating missing signal values as not poor."""
    return F.coalesce(is_poor_signal(), F.lit(False))


def risk_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the mean squared error (Brier score) of the model and of the baseline."""
    outcome = is_poor_reception().cast("double")
    return scored.agg(
        F.avg(F.pow(F.col("risk") - outcome, 2)).alias("model_error"),
        F.avg(F.pow(F.col("baseline_risk") - outcome, 2)).alias("baseline_error"),
    )
