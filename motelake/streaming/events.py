"""Event detection on streaming readings: temperature alerts, motion sessions and battery status changes.

These jobs keep their state between micro-batches in stored tables. Spark's per-key stateful operators would
send all rows of a high-volume device through one task, and would emit a session only after it has closed.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motelake.analytics.climate import (
    ANOMALY_DEVIATIONS,
    find_temperature_anomalies,
    temperature_baselines,
)
from motelake.functions.clock import DAY, HOUR, arrived_within
from motelake.functions.nulls import all_not_null
from motelake.functions.thresholds import battery_band, is_motion
from motelake.operators.sequences import (
    merge_spans,
    filter_running_maxima,
    compute_runs_per_slice,
    merge_runs,
)
from motelake.schema import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, make_schema
from motelake.session import cached, checkpoint
from motelake.store import Mark, SensorStore, Table
from motelake.store.sensor_store import DEVICE_BUCKET_EXPR
from motelake.streaming.sinks import start_sink

BASELINE_SCHEMA = make_schema(device_name=STRING, mean=DOUBLE, deviation=DOUBLE)
ALERT_SCHEMA = make_schema(
    arrival_id=BIGINT,
    time=TIMESTAMP,
    device_name=STRING,
    dev_place=STRING,
    temperature=DOUBLE,
    mean_temp=DOUBLE,
    std_deviations=DOUBLE,
)
SESSION_SCHEMA = make_schema(
    device_name=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    motion_events=BIGINT,
    peak_motion=INT,
)
BATTERY_STATE_SCHEMA = make_schema(
    device_name=STRING, time=TIMESTAMP, battery_status=STRING
)
BATTERY_CHANGE_SCHEMA = make_schema(
    arrival_id=BIGINT,
    device_name=STRING,
    time=TIMESTAMP,
    vdd=INT,
    previous_status=STRING,
    battery_status=STRING,
)

_BASELINE_TABLE = "temperature_baselines"


def alert_table(store: SensorStore) -> Table:
    """Return the table of arrivals whose temperature is anomalous relative to their device's baseline."""
    return store.side_table("temperature_alerts", ALERT_SCHEMA)


def session_table(store: SensorStore) -> Table:
    """Return the table of motion sessions per device, including sessions that are still open."""
    return store.side_table(
        "motion_sessions", SESSION_SCHEMA, "session_end", section_by="hour(session_end)"
    )


def battery_change_table(store: SensorStore) -> Table:
    """Return the table of arrivals at which a device's battery status changed between Good, Fair and Low."""
    return store.side_table("battery_changes", BATTERY_CHANGE_SCHEMA)


def fit_alert_baselines(store: SensorStore, history: DataFrame | None = None) -> None:
    """Compute and store each device's temperature baseline from ``history``, by default the stored readings."""
    readings = store.readings.read() if history is None else history
    store.side_table(_BASELINE_TABLE, BASELINE_SCHEMA).overwrite(
        temperature_baselines(readings)
    )


def start_temperature_alerts(
    arrivals: DataFrame,
    store: SensorStore,
    checkpoint_dir: str,
    interval: str | None = None,
    deviations: float = ANOMALY_DEVIATIONS,
) -> StreamingQuery:
    """Write an alert for each arrival that is anomalous against the baseline stored by :func:`fit_alert_baselines`."""
    temperatures = arrivals.select(
        "arrival_id", "time", "device_name", "dev_place", "temperature"
    )
    alerts = find_temperature_anomalies(
        temperatures, store.table(_BASELINE_TABLE).read(), deviations
    )
    return start_sink(alerts, alert_table(store).append, checkpoint_dir, interval)


def start_motion_sessions(
    arrivals: DataFrame,
    store: SensorStore,
    checkpoint_dir: str,
    interval: str | None = None,
    gap: timedelta = timedelta(minutes=30),
    lateness: timedelta = timedelta(hours=3),
) -> StreamingQuery:
    """Sessionize each device's motion readings. A session continues while readings are at most ``gap`` apart.

    Each micro-batch is merged with the stored sessions in the hourly buckets it can affect, and may bridge two of them.
    Older sessions are never reread.
    """
    table = session_table(store)
    events = arrivals.filter(
        all_not_null("device_name") & is_motion() & arrived_within(lateness)
    ).select(
        "device_name",
        F.col("time").alias("start"),
        F.col("time").alias("end"),
        F.lit(1).cast("bigint").alias("motion_events"),
        F.col("acc_motion").alias("peak_motion"),
    )

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        def merge_sessions(existing: DataFrame) -> DataFrame:
            spans = existing.toDF(*batch.columns).union(batch)
            sessions = merge_spans(
                spans,
                ["device_name"],
                gap,
                {"motion_events": F.sum, "peak_motion": F.max},
            )
            return sessions.toDF(*SESSION_SCHEMA.names)

        with cached(batch):
            buckets = table.sections_of(
                batch.select(
                    F.explode(F.array(F.col("end") - gap, "end")).alias("session_end")
                )
            )
            if buckets:
                min_bucket = min(buckets)
                days = {day for day, _ in buckets} | {
                    entry.day for entry in table.folders()
                }
                table.revise(
                    {
                        bucket
                        for bucket in product(days, range(24))
                        if bucket >= min_bucket
                    },
                    merge_sessions,
                    mark,
                )

    return start_sink(events, process_batch, checkpoint_dir, interval)


def start_battery_changes(
    arrivals: DataFrame,
    store: SensorStore,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Record each device's initial battery status and every subsequent change.

    A reading is used only if it is newer than all earlier arrivals from its device, which excludes late and duplicate
    frames. State is looked up only for the batch's devices, and runs are reduced by hour and then by day to limit skew.
    """
    changes_table = battery_change_table(store)
    state_table = store.side_table(
        "battery_state", BATTERY_STATE_SCHEMA, section_by=DEVICE_BUCKET_EXPR
    )
    battery_readings = (
        arrivals.select("device_name", "arrived_at", "arrival_id", "time", "vdd")
        .filter(all_not_null("device_name", "vdd"))
        .withColumn("battery_status", battery_band(F.col("vdd")))
    )

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        key_cols = ["device_name"]
        previous_state = state_table.read(
            state_table.listing().holding(state_table.sections_of(batch))
        )
        previous_state = previous_state.join(
            batch.select(key_cols).distinct(), key_cols, "left_semi"
        )
        # A state row has null arrival columns, so it sorts before its device's new rows and starts the first run.
        combined = previous_state.unionByName(batch, allowMissingColumns=True)
        in_order_readings = filter_running_maxima(
            combined, key_cols, ["arrived_at", "arrival_id"], "time", HOUR
        )
        hourly_runs = compute_runs_per_slice(
            in_order_readings.drop("arrived_at"), key_cols, "battery_status", HOUR
        )
        daily_runs = merge_runs(hourly_runs, key_cols, "battery_status", within=DAY)
        runs = checkpoint(merge_runs(daily_runs, key_cols, "battery_status"))
        transitions = runs.withColumnsRenamed(
            {"valid_from": "time", "previous_value": "previous_status"}
        )
        changes_table.append(
            transitions.filter(all_not_null("arrival_id")).select(
                *BATTERY_CHANGE_SCHEMA.names
            ),
            mark,
        )
        # Commit the state last, so that a batch retried after a failure between the commits still sees the old state.
        latest_state = runs.filter(F.col("valid_to").isNull()).withColumnRenamed(
            "last_seen", "time"
        )
        state_table.upsert(
            latest_state.select(*BATTERY_STATE_SCHEMA.names), key_cols, mark
        )

    return start_sink(battery_readings, process_batch, checkpoint_dir, interval)
