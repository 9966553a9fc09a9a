"""Queries that fit the models on a dataset directory. Error metrics and centroids are written as job reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motelake.models import (
    climate_clusters,
    clipping,
    faults,
    forecast,
    regression,
    signal_risk,
)
from motelake.session import checkpoint
from motelake.sources.csv_files import write_job_report
from motelake.sources.dataset import FORECAST_TIME, incoming_readings, sensor_data
from motelake.store import scratch_store


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hardware unit's battery drain rate and the days until its battery level is Low."""
    return regression.battery_life_forecast(sensor_data(spark, data_dir))


def path_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit signal strength against distance for each gateway."""
    return regression.path_loss_model(sensor_data(spark, data_dir))


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's temperature baseline with outliers removed by sigma clipping."""
    return clipping.clipped_baseline(sensor_data(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's forecast and actual temperatures for the 24 hours after the snapshot."""
    predictions = forecast.forecast_temperature(
        sensor_data(spark, data_dir), FORECAST_TIME
    )
    forecast_with_actuals = checkpoint(
        forecast.with_actuals(
            predictions, incoming_readings(spark, data_dir), FORECAST_TIME
        )
    )
    write_job_report(forecast.forecast_errors(forecast_with_actuals), "forecast_errors")
    return forecast_with_actuals.select(
        "device_name", "hour", "forecast_temp", "actual_temp"
    )


def place_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the places into four clusters by their daily temperature curve."""
    clusters = climate_clusters.cluster_places(sensor_data(spark, data_dir))
    write_job_report(clusters.mean_curves(), "cluster_curves")
    return clusters.places


def poor_signal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming reading's predicted probability of poor reception and the actual outcome."""
    model = signal_risk.fit_risk_model(
        scratch_store(spark), sensor_data(spark, data_dir)
    )
    scored = signal_risk.score_risk(model, incoming_readings(spark, data_dir))
    write_job_report(signal_risk.risk_errors(scored), "risk_errors")
    return scored.select(
        "arrival_id", signal_risk.is_poor_reception().alias("is_poor"), "risk"
    )


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all device-days by their distance from the device's baseline."""
    return faults.fault_scores(sensor_data(spark, data_dir))
