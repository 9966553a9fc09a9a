"""Stateful sliding-window aggregations whose updates are upserted into a table.

Late rows are identified by their own ``arrived_at``, not by the watermark, so results do not
depend on micro-batch boundaries. The watermark is only used to evict state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motelake.functions.clock import (
    EPOCH,
    HOUR,
    QUARTER_HOUR,
    SECOND,
    arrived_within,
    duration_micros,
    time_bucket,
)
from motelake.functions.nulls import all_not_null
from motelake.functions.thresholds import is_poor_signal
from motelake.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, make_schema
from motelake.store import SensorStore, Table
from motelake.streaming.sinks import start_sink

SIGNAL_TABLE = "poor_signal_windows"
SIGNAL_SCHEMA = make_schema(
    gateway_id=STRING,
    window_start=TIMESTAMP,
    readings=BIGINT,
    poor_readings=BIGINT,
    poor_share=DOUBLE,
)


def signal_table(store: SensorStore) -> Table:
    """Return the table of poor-signal ratios per gateway and sliding window, including open windows."""
    return store.side_table(
        SIGNAL_TABLE, SIGNAL_SCHEMA, "window_start", section_by="hour(window_start)"
    )


def start_poor_signal_windows(
    arrivals: DataFrame,
    store: SensorStore,
    checkpoint_dir: str,
    interval: str | None = None,
    lateness: timedelta = timedelta(hours=3),
) -> StreamingQuery:
    """Start a query that counts poor-signal readings per gateway in one-hour windows sliding every 15 minutes.

    Each micro-batch contains the latest totals of the windows it updated, so the upsert is idempotent.
    """
    table = signal_table(store)
    keys = ["gateway_id", "window_start"]
    is_eligible = all_not_null("gateway_id") & arrived_within(lateness)
    window_stats_df = (
        _group_by_window(arrivals, is_eligible, "gateway_id", open_for=HOUR + lateness)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_poor_signal()).alias("poor_readings"),
        )
        .withColumn("poor_share", F.col("poor_readings") / F.col("readings"))
        .select(*SIGNAL_SCHEMA.names)
    )
    return start_sink(
        window_stats_df,
        lambda batch_df, _: table.upsert(batch_df, keys),
        checkpoint_dir,
        interval,
        "update",
    )


def _group_by_window(
    arrivals: DataFrame, is_eligible: Column, key: str, open_for: timedelta
) -> GroupedData:
    """Group eligible rows by ``key`` and ``window_start``. A window's state expires ``open_for`` after its start.

    Each arrival also emits one row with a null window and ``arrived_at`` as its event time, so the watermark advances
    even when only late rows arrive. Windows that start after their row's arrival bypass the watermark; otherwise one
    device with a fast clock would close the windows for all keys.
    """
    window_starts = [
        time_bucket(QUARTER_HOUR) - step * QUARTER_HOUR
        for step in range(HOUR // QUARTER_HOUR)
    ]
    windows = F.when(is_eligible, F.array(F.lit(None), *window_starts))
    # Spark's watermark starts at the Unix epoch and would drop rows at or before it.
    event_time = F.when(
        all_not_null("window_start"), F.greatest("window_start", F.lit(EPOCH + SECOND))
    )
    exploded_df = arrivals.withColumn("window_start", F.explode_outer(windows))
    exploded_df = exploded_df.withColumn("opened", F.coalesce(event_time, "arrived_at"))
    is_plausible = F.col("opened") <= F.col("arrived_at")
    watermarked_df = exploded_df.filter(is_plausible).withWatermark(
        "opened", f"{duration_micros(open_for + SECOND)} microseconds"
    )
    # Reference the event-time column to prevent predicate pushdown below the watermark.
    has_window = F.nvl2("window_start", "opened", "window_start").isNotNull()
    return (
        watermarked_df.filter(has_window)
        .union(exploded_df.filter(~is_plausible))
        .groupBy("opened", "window_start", key)
    )
