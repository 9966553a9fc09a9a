"""Tests for streaming jobs across restarts, failures and batch boundaries. All log lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motelake.ingest.arrivals import backfill_arrivals
from motelake.ingest.importer import get_quarantine_table
from motelake.plans.reports import run_report
from motelake.rollups.hourly import hourly_rollup, rebuild_hourly
from motelake.rollups.latest import latest_table
from motelake.streaming import events, loading, windows
from motelake.streaming.replay import split_into_batches, await_all, replay
from motelake.streaming.sources import read_arrival_stream, read_log_file_stream
from tests.building import arrivals, at, frame, make_log_lines, readings, make_rows
from tests.comparing import assert_same_rows, rows

STATE_STORES = "org.apache.spark.sql.execution.streaming.state"


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes any given arrivals to the inbox and runs a query over all available input."""
    written_records = []

    def run(
        start_query,
        records: list[dict] = (),
        checkpoint: str = "checkpoint",
        **common_fields,
    ):
        if records:
            arrivals(
                spark, records, len(written_records), **common_fields
            ).write.parquet(str(tmp_path / "inbox"), mode="append")
            written_records.extend(records)
        query = start_query(
            read_arrival_stream(spark, str(tmp_path / "inbox")),
            store,
            str(tmp_path / checkpoint),
        )
        await_all(query)
        return query

    return run


def count_state_rows(query) -> int:
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


@pytest.mark.parametrize("count", [1, 4, 50])
def test_batches_contain_every_row_exactly_once_in_order(spark, count):
    input_df = spark.range(60).selectExpr("id div 10 AS position")
    batches = [
        sorted(rows(batch_df))
        for batch_df in split_into_batches(input_df, F.col("position"), count)
    ]
    assert sum(batches, []) == sorted(rows(input_df))
    assert len(batches) >= min(count, 6)


def test_log_files_are_ingested_exactly_once_after_failure(
    spark, store, tmp_path, stopped_before_publishing
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_import(checkpoint: str = "checkpoint") -> None:
        stream_df = read_log_file_stream(spark, str(inbox), maxFilesPerTrigger=2)
        await_all(
            loading.start_import(
                stream_df, store, str(tmp_path / checkpoint), update_rollup=True
            )
        )

    (inbox / "a.log").write_text(f"{frame()}\n\n{{\n{frame()}\n")
    with stopped_before_publishing("rejected_lines"):
        run_import()
    (inbox / "b.log").write_text("[]\n{}\n")
    run_import()
    assert store.readings.read().count() == 3
    assert_same_rows(
        get_quarantine_table(store).read().select("line_id", "line"),
        [(3, "{"), (1, "[]")],
    )
    run_import("another checkpoint")
    assert store.readings.read().count() == 6
    assert_same_rows(store.hourly.read(), hourly_rollup(store.readings.read()))


def test_rollup_accepts_rows_up_to_three_hours_late_and_backfills_the_rest(
    store, deliver, stopped_before_publishing
):
    start_query = loading.start_arrivals
    future_dated = {"time": at(days=400), "arrived_at": at(hours=3)}
    with stopped_before_publishing("sensor_data"):
        deliver(
            start_query, [{"temperature": 1.0}, {"time": at(hours=3)}, future_dated]
        )
    deliver(start_query)
    at_cutoff = {"arrived_at": at(hours=3), "temperature": 3.0}
    past_cutoff = {"time": at(minutes=59), "arrived_at": at(hours=3, microseconds=1)}
    with stopped_before_publishing("sensor_data_hourly"):
        deliver(start_query, [at_cutoff, past_cutoff, future_dated])
    query = deliver(start_query, [{"time": at(hours=9)}])
    assert_same_rows(
        run_report(store, "hourly", at(hours=9)).select(
            "hour", "avg_temp", "reading_count"
        ),
        [
            (at(), 2.0, 2),
            (at(hours=3), None, 1),
            (at(hours=9), None, 1),
            (at(days=400), None, 2),
        ],
    )
    assert (
        store.readings.read().count() == 7
        and query.lastProgress["stateOperators"] == []
    )

    backfill_arrivals(store)
    deliver(start_query, checkpoint="lost and started afresh")
    assert store.readings.read().count() == 7
    assert_same_rows(store.hourly.read(), hourly_rollup(store.readings.read()))


def test_stream_does_not_overwrite_concurrent_backfill(store, deliver, monkeypatch):
    def publish_after_backfill(*args, **kwargs):
        monkeypatch.undo()
        backfill_arrivals(store)
        store.hourly.publish(*args, **kwargs)

    monkeypatch.setattr(store.hourly, "publish", publish_after_backfill)
    deliver(loading.start_arrivals, make_rows("arrived_at", [at(hours=2), at(hours=4)]))
    assert rows(store.hourly.read().select("hour", "reading_count")) == [(at(), 2)]


def test_stream_merges_into_existing_rollup_then_rewrites_only_affected_hours(
    spark, store, deliver
):
    store.append(
        readings(spark, make_rows("time", [at(hours=hour) for hour in (-5, 1, 8)]))
    )
    rebuild_hourly(store)
    deliver(loading.start_arrivals, make_rows("time", [at(hours=8), at(hours=9)]))
    folders_before = set(store.hourly.folders())
    deliver(loading.start_arrivals, [{"time": at(hours=9)}])
    assert [
        folder.section for folder in folders_before - set(store.hourly.folders())
    ] == [9]
    expected = [
        (at(hours=hour), count) for hour, count in ((-5, 1), (1, 1), (8, 2), (9, 2))
    ]
    assert_same_rows(store.hourly.read().select("hour", "reading_count"), expected)


@pytest.mark.parametrize(
    "state_store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_each_reception_is_counted_in_four_sliding_windows(
    store, deliver, configure, state_store
):
    configure(
        {
            "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORES}.{state_store}"
        }
    )
    start_query = windows.start_poor_signal_windows
    deliver(
        start_query,
        [{"rssi": -101}, {"time": at(hours=3), "gateway_id": "other"}],
        gateway_id="g",
    )
    unchanged_folders = {
        folder
        for folder in windows.signal_table(store).folders()
        if folder.section in (2, 3)
    }
    next_batch = make_rows("arrived_at", [at(hours=3), at(hours=3, seconds=1)]) + [
        {"time": at(hours=9), "gateway_id": "other"}
    ]
    query = deliver(start_query, next_batch, gateway_id="g")
    result_df = windows.signal_table(store).read().filter("gateway_id = 'g'")
    assert_same_rows(
        result_df, [("g", at(minutes=-15 * step), 2, 1, 0.5) for step in range(4)]
    )
    assert count_state_rows(query) == 4
    assert len(unchanged_folders) == 2 and unchanged_folders < set(
        windows.signal_table(store).folders()
    )
    assert (
        count_state_rows(
            deliver(
                start_query, [{"arrived_at": at(hours=13, minutes=1)}], gateway_id="g"
            )
        )
        == 0
    )


def test_out_of_order_reading_does_not_overwrite_latest(store, deliver):
    deliver(
        loading.start_latest_readings,
        [{"time": at(days=9), "vdd": 1}, {"device_name": None, "vdd": 2}],
    )
    folders_before = set(latest_table(store).folders())
    deliver(
        loading.start_latest_readings,
        [{"vdd": 3}, {"device_name": None, "time": at(hours=1)}],
    )
    assert_same_rows(
        latest_table(store).read().select("device_name", "vdd"),
        [("a", 1), (None, None)],
    )
    unchanged_folders = folders_before & set(latest_table(store).folders())
    assert rows(latest_table(store).read(unchanged_folders).select("device_name")) == [
        ("a",)
    ]


def test_query_with_trigger_interval_keeps_running(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream_df = read_arrival_stream(spark, str(inbox))
    query = loading.start_latest_readings(
        stream_df, store, str(tmp_path / "checkpoint"), interval="200 milliseconds"
    )
    try:
        for hour in range(2):
            arrivals(spark, [{"time": at(hours=hour)}], hour).write.parquet(
                str(inbox), mode="append"
            )
            # Wait twice: the first call may return after a trigger that listed the directory before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(latest_table(store).read().select("time")) == [
                (at(hours=hour),)
            ]
    finally:
        query.stop()


def test_alerts_are_emitted_exactly_once_against_fixed_baseline(
    spark, store, deliver, stopped_before_publishing
):
    history = make_rows("temperature", [-1.0, 0.0, 1.0]) + make_rows(
        "temperature", [5.0, 5.0], device_name="stuck"
    )
    store.append(readings(spark, history))
    events.fit_alert_baselines(store)
    with stopped_before_publishing("temperature_alerts"):
        deliver(
            events.start_temperature_alerts,
            make_rows("temperature", [2.0, -3.0, -3.0, None]),
        )
    deliver(
        events.start_temperature_alerts,
        make_rows("device_name", ["a", "stuck", "new", None]),
        temperature=50.0,
    )
    alerts_df = events.alert_table(store).read().select("arrival_id", "std_deviations")
    assert_same_rows(alerts_df, [(1, 3.0), (2, 3.0), (4, 50.0)])


def test_late_reading_merges_sessions_across_midnight(store, deliver):
    start_query = events.start_motion_sessions
    deliver(
        start_query,
        make_rows("time", [at(hours=-5), at(minutes=-30), at(minutes=30)]),
        acc_motion=1,
    )
    [closed_session_folder] = (
        folder
        for folder in events.session_table(store).folders()
        if folder.section == 19
    )
    deliver(
        start_query,
        [
            {"arrived_at": at(hours=3), "acc_motion": 9},
            {"time": at(hours=1, microseconds=1)},
        ],
        acc_motion=2,
    )
    assert_same_rows(
        events.session_table(store).read().drop("device_name"),
        [
            (at(hours=-5), at(hours=-5), 1, 1),
            (at(minutes=-30), at(minutes=30), 3, 9),
            (at(hours=1, microseconds=1), at(hours=1, microseconds=1), 1, 2),
        ],
    )
    assert closed_session_folder in events.session_table(store).folders()


def test_battery_state_is_recovered_after_failure(
    store, deliver, stopped_before_publishing
):
    def make_voltage_rows(*samples: tuple[int, int], arrival_hour: int) -> list[dict]:
        return [
            {"time": at(hours=hour), "vdd": vdd, "arrived_at": at(hours=arrival_hour)}
            for hour, vdd in samples
        ]

    with stopped_before_publishing("battery_state"):
        deliver(
            events.start_battery_changes,
            make_voltage_rows(
                (1, 3600), (1, 3000), (2, 3400), (4, 3300), arrival_hour=4
            ),
        )
    deliver(
        events.start_battery_changes,
        make_voltage_rows((3, 3000), (5, 3500), (6, 3200), arrival_hour=6),
    )
    changes_df = (
        events.battery_change_table(store)
        .read()
        .select("arrival_id", "previous_status", "battery_status")
    )
    assert_same_rows(
        changes_df, [(0, None, "Good"), (2, "Good", "Fair"), (6, "Fair", "Low")]
    )


def test_replayed_log_is_compressed_and_fully_imported(spark, store):
    lines = [frame(at(seconds=second)) for second in range(600)]
    batch_bytes = []

    def start_query(input_dir, checkpoint_dir):
        batch_bytes.append(
            spark.read.load(input_dir, format="binaryFile")
            .agg(F.sum("length"))
            .first()[0]
        )
        return loading.start_import(
            read_log_file_stream(spark, input_dir), store, checkpoint_dir
        )

    replay(
        make_log_lines(spark, lines),
        F.col("line_id"),
        start_query,
        count=1,
        as_log=True,
    )
    assert batch_bytes[0] < sum(map(len, lines)) / 4
    assert_same_rows(
        store.readings.read().select("time"),
        [(at(seconds=second),) for second in range(600)],
    )
