"""Report registry: seven common reports under short names, and every analysis under its function name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from motelake.analytics import (
    climate,
    devices,
    gateways,
    inventory,
    payloads,
    quality,
    signal,
)
from motelake.functions.clock import DAY, as_utc
from motelake.maintenance import storage
from motelake.models import clipping, faults, regression
from motelake.rollups import hourly
from motelake.store import SensorStore

ReportFn = Callable[[SensorStore, datetime], DataFrame]


def _all_readings_report(analysis: Callable[[DataFrame], DataFrame]) -> ReportFn:
    return lambda store, as_of: analysis(store.readings.read())


def _last_day_report(analysis: Callable[[DataFrame, datetime], DataFrame]) -> ReportFn:
    return lambda store, as_of: analysis(store.readings.scan(start=as_of - DAY), as_of)


_ANALYSES = (
    inventory.records_per_device,
    inventory.recent_readings,
    climate.humidity_by_place,
    climate.daily_temperature,
    climate.daily_humidity,
    climate.daily_climate,
    climate.daily_summary,
    climate.weekly_summary,
    climate.moving_average,
    climate.temperature_extremes,
    climate.temperature_anomalies,
    climate.temperature_humidity_corr,
    devices.battery_status,
    devices.daily_battery,
    devices.motion_summary,
    devices.recent_motion,
    signal.signal_by_device,
    signal.poor_signal,
    signal.signal_percentiles,
    quality.null_profile,
    quality.readings_per_day,
    quality.data_gaps,
    quality.hourly_gap_fill,
    quality.frame_loss,
    gateways.gateway_overview,
    gateways.gateway_locations,
    gateways.gateway_site_clusters,
    gateways.coverage_islands,
    payloads.payload_key_profile,
    regression.battery_life_forecast,
    regression.path_loss_model,
    clipping.clipped_baseline,
    faults.fault_scores,
)

REPORTS: dict[str, ReportFn] = {
    "stats": lambda store, as_of: storage.table_stats(store),
    "devices": _all_readings_report(inventory.device_summary),
    "latest": _all_readings_report(inventory.latest_readings),
    "chunks": lambda store, as_of: storage.chunk_report(store),
    "hourly": lambda store, as_of: hourly.hourly_last_day(store.hourly, as_of),
    "temp": _all_readings_report(climate.temperature_by_place),
    "battery": _all_readings_report(devices.battery_summary),
    **{analysis.__name__: _all_readings_report(analysis) for analysis in _ANALYSES},
    "hourly_temperature": _last_day_report(climate.hourly_temperature),
    "quarter_hour_summary": _last_day_report(climate.quarter_hour_summary),
    "hourly_last_week": lambda store, as_of: hourly.hourly_last_week(
        store.hourly, as_of
    ),
    "device_health_board": lambda store, as_of: devices.device_health_board(
        store.readings.read(), as_of
    ),
    "device_outages": lambda store, as_of: quality.device_outages(
        store.readings.read(), as_of
    ),
    "compression_report": lambda store, as_of: storage.compression_report(store),
}


def run_report(
    store: SensorStore, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Run the named report. Lookback windows are relative to ``as_of``, which defaults to now."""
    if name not in REPORTS:
        raise ValueError(
            f"There is no report {name!r}. Choose from: {', '.join(REPORTS)}."
        )
    return REPORTS[name](store, as_utc(as_of))
