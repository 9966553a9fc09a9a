"""Entry points that run the analytics queries on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motelake.analytics import (
    climate,
    devices,
    gateways,
    inventory,
    payloads,
    quality,
    radio_trials,
    signal,
)
from motelake.operators.layout import spread
from motelake.sources.dataset import (
    REPORT_TIME,
    radio_records,
    sensor_data,
    weather_obs,
)

# Payload keys and values that operators monitor.
DEFAULT_PAYLOAD_SEARCHES = {
    "has_co2": payloads.PayloadSearch("co2"),
    "door_open": payloads.PayloadSearch("door", "open"),
    "leak": payloads.PayloadSearch("waterleak", 1),
}


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all readings."""
    return inventory.total_records(sensor_data(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates with readings."""
    return inventory.date_range(sensor_data(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices and places."""
    return inventory.distinct_counts(sensor_data(spark, data_dir))


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and date range per device and place."""
    return inventory.device_summary(sensor_data(spark, data_dir))


def device_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per device and place."""
    return inventory.device_record_counts(sensor_data(spark, data_dir))


def records_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and date range per device, hardware unit and place."""
    return inventory.records_per_device(sensor_data(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device."""
    return inventory.latest_readings(sensor_data(spark, data_dir))


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent readings."""
    return inventory.recent_readings(sensor_data(spark, data_dir))


def temperature_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature statistics per place."""
    return climate.temperature_by_place(sensor_data(spark, data_dir))


def humidity_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max humidity per place."""
    return climate.humidity_by_place(sensor_data(spark, data_dir))


def daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max temperature per day and place."""
    return climate.daily_temperature(sensor_data(spark, data_dir))


def daily_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean humidity per day and place."""
    return climate.daily_humidity(sensor_data(spark, data_dir))


def daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature and humidity per day and place."""
    return climate.daily_climate(sensor_data(spark, data_dir))


def hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's hourly mean temperature over the snapshot's last 24 hours."""
    return climate.hourly_temperature(sensor_data(spark, data_dir), REPORT_TIME)


def quarter_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's last 24 hours in 15-minute buckets."""
    return climate.quarter_hour_summary(sensor_data(spark, data_dir), REPORT_TIME)


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return climate means and reading counts per week and place."""
    return climate.weekly_summary(sensor_data(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's daily mean temperature with its 7-day moving average."""
    return climate.moving_average(sensor_data(spark, data_dir))


def temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings at the maximum or minimum temperature."""
    return climate.temperature_extremes(sensor_data(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than two standard deviations from their device's mean temperature."""
    return climate.temperature_anomalies(sensor_data(spark, data_dir))


def temperature_humidity_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between temperature and humidity per place."""
    return climate.temperature_humidity_corr(sensor_data(spark, data_dir))


def battery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device's battery level as Good, Fair or Low."""
    return devices.battery_status(sensor_data(spark, data_dir))


def battery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's peak and mean voltage."""
    return devices.battery_summary(sensor_data(spark, data_dir))


def daily_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean voltage per day and device."""
    return devices.daily_battery(sensor_data(spark, data_dir))


def motion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of readings with motion per device and place."""
    return devices.motion_summary(sensor_data(spark, data_dir))


def recent_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent strong motion events."""
    return devices.recent_motion(sensor_data(spark, data_dir))


def device_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return liveness, battery, signal, motion and missing-value metrics per device."""
    return devices.device_health_board(sensor_data(spark, data_dir), REPORT_TIME)


def signal_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's mean signal strength and signal-to-noise ratio."""
    return signal.signal_by_device(sensor_data(spark, data_dir))


def poor_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with poor signal quality."""
    return signal.poor_signal(sensor_data(spark, data_dir))


def approx_signal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate signal level percentiles per gateway."""
    return signal.signal_percentiles(sensor_data(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and percentages for temperature, humidity and voltage."""
    return quality.null_profile(sensor_data(spark, data_dir))


def readings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and active devices per day."""
    return quality.readings_per_day(sensor_data(spark, data_dir))


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with fewer than 100 readings."""
    return quality.data_gaps(sensor_data(spark, data_dir))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's outages longer than three hours."""
    return quality.device_outages(sensor_data(spark, data_dir), REPORT_TIME)


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's hourly temperature, with short gaps interpolated."""
    return quality.hourly_gap_fill(sensor_data(spark, data_dir))


def frame_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost frames and restarts per hardware unit and day."""
    return quality.frame_loss(sensor_data(spark, data_dir))


def gateway_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct gateway and position pairs."""
    return gateways.gateway_positions(sensor_data(spark, data_dir))


def gateway_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway counts and the centroid of their positions."""
    return gateways.gateway_overview(sensor_data(spark, data_dir))


def gateway_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct positions reported by each gateway."""
    return gateways.gateway_locations(sensor_data(spark, data_dir))


def gateway_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reported gateway positions into physical sites."""
    return gateways.gateway_site_clusters(sensor_data(spark, data_dir))


def coverage_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the device-gateway graph."""
    return gateways.coverage_islands(sensor_data(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types found in payloads."""
    readings = sensor_data(spark, data_dir).select("time", "device_name", "raw_object")
    return payloads.payload_key_profile(spread(readings))


def search_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that match the default payload searches."""
    readings = sensor_data(spark, data_dir).select(
        "time", "device_name", "dev_place", "raw_object"
    )
    return payloads.search_payload(readings, DEFAULT_PAYLOAD_SEARCHES)


def signal_weather_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between signal strength and rainfall per link."""
    return signal.signal_weather_corr(
        sensor_data(spark, data_dir), weather_obs(spark, data_dir)
    )


def radio_delivery_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message delivery ratio per trial, endpoint and setting."""
    return radio_trials.delivery_ratio(radio_records(spark, data_dir))


def radio_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link quality by channel, spreading factor and hour of day."""
    return radio_trials.build_channel_profile(radio_records(spark, data_dir))
