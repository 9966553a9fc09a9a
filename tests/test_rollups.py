"""Tests for derived tables: update scope, idempotency and recovery from interrupted writes."""

from __future__ import annotations

from datetime import UTC, date, timedelta

from motelake.maintenance.retention import drop_expired_days
from motelake.rollups import activity, hourly, latest, placements
from motelake.store import Mark
from tests.building import at, readings, make_rows
from tests.comparing import assert_same_rows, rows


def readings_at_hours(spark, *hours: float, **common_fields):
    return readings(
        spark, make_rows("time", [at(hours=hour) for hour in hours]), **common_fields
    )


def counts_by_hour(store) -> dict[int, int]:
    hourly_counts = rows(store.hourly.read().select("hour", "reading_count"))
    assert len(hourly_counts) == len(dict(hourly_counts))
    return {(hour - at()) // timedelta(hours=1): count for hour, count in hourly_counts}


def test_rollup_counts_readings_with_null_values(spark):
    input_df = readings(spark, [{"temperature": 10.0, "vdd": 3000}, {"vdd": 3001}])
    assert rows(hourly.hourly_rollup(input_df)) == [
        (at(), "a", "roof", 10.0, 10.0, 10.0, None, None, None, 3000.5, 2)
    ]


def test_rebuild_overwrites_existing_rollup(spark, store):
    hourly.rebuild_hourly(store, readings_at_hours(spark, 0, 30))
    store.append(readings_at_hours(spark, 1))
    hourly.rebuild_hourly(store)
    assert counts_by_hour(store) == {1: 1}


def test_refresh_updates_only_complete_hours_within_offsets(
    spark, store, stopped_before_publishing
):
    hourly.rebuild_hourly(store, readings_at_hours(spark, -1, 8, 9, 11))
    store.append(readings_at_hours(spark, *[-1, 8, 9, 10, 11] * 2))
    previous_day_folders = store.hourly.folders(lambda day: day < date(2024, 1, 1))
    with stopped_before_publishing("sensor_data_hourly"):
        hourly.refresh_hourly(store, at(hours=12))
    hourly.refresh_hourly(store, at(hours=12.5))
    assert counts_by_hour(store) == {-1: 1, 8: 1, 9: 1, 10: 2, 11: 1}
    for _ in range(2):
        hourly.refresh_hourly(store, at(hours=12))
        assert counts_by_hour(store) == {-1: 1, 8: 1, 9: 2, 10: 2, 11: 1}
    assert set(previous_day_folders) < set(store.hourly.folders())
    hourly.refresh_hourly(store, at(hours=12), start_offset=None)
    assert counts_by_hour(store) == {-1: 2, 8: 2, 9: 2, 10: 2, 11: 1}


def test_backfill_recomputes_only_hours_with_new_rows(
    spark, store, stopped_before_publishing
):
    store.append(readings_at_hours(spark, 1, 2, 2))
    hourly.rebuild_hourly(store, readings_at_hours(spark, 1, 2))
    late_df = readings_at_hours(spark, 1.5, -100)
    with stopped_before_publishing("sensor_data_hourly"):
        hourly.append_and_backfill(store, late_df, Mark("late"))
    for _ in range(2):
        hourly.append_and_backfill(store, late_df, Mark("late"))
        assert counts_by_hour(store) == {-100: 1, 1: 2, 2: 1}


def test_rollup_is_preserved_after_raw_readings_expire(spark, store):
    store.append(readings_at_hours(spark, 0, 0, 48))
    hourly.rebuild_hourly(store)
    drop_expired_days(store, at(days=3), timedelta(days=1))
    hourly.append_and_backfill(store, readings_at_hours(spark, 0, 48), Mark("late"))
    hourly.refresh_hourly(store, at(days=3), start_offset=None)
    assert counts_by_hour(store) == {0: 2, 48: 2}
    assert rows(hourly.check_rollup(store).differences) == [
        (at(), "a", "roof", 1, 2, "frozen")
    ]


def test_missing_buckets_are_created_for_expired_days(spark, store):
    store.append(readings_at_hours(spark, 0, 0, 5, 48))
    hourly.rebuild_hourly(store)
    drop_expired_days(store, at(days=3), timedelta(days=1))
    report_df = hourly.append_and_backfill(
        store, readings_at_hours(spark, 0, 1, 48), Mark("late")
    )
    assert rows(
        report_df.orderBy("hour").select("reading_count", "late_readings", "status")
    ) == [
        (2, 1, "frozen"),
        (1, 1, "created"),
        (1, 0, "unchanged"),
        (2, 1, "updated"),
    ]
    store.append(readings_at_hours(spark, 2))
    assert_same_rows(
        hourly.check_rollup(store).differences.select("status"),
        [("frozen",), ("missing",)],
    )
    hourly.repair_rollup(store)
    assert counts_by_hour(store) == {0: 2, 1: 1, 2: 1, 5: 1, 48: 2}


def test_missing_and_stale_buckets_are_detected_and_repaired(spark, store):
    assert hourly.check_rollup(store).first_hour is None
    store.append(readings_at_hours(spark, 0, 1, 1, 30, 50, device_name=None))
    hourly.rebuild_hourly(store, readings_at_hours(spark, 0, 1, 30, device_name=None))
    check = hourly.check_rollup(store)
    assert (check.first_hour, check.last_hour) == (
        at().replace(tzinfo=UTC),
        at(hours=30).replace(tzinfo=UTC),
    )
    expected = [
        (at(hours=1), None, "roof", 2, 1, "stale"),
        (at(hours=50), None, "roof", 1, 0, "missing"),
    ]
    assert_same_rows(check.differences, expected)
    hourly.repair_rollup(store)
    assert counts_by_hour(store) == {0: 1, 1: 2, 30: 1, 50: 1}


def test_recent_hours_use_exclusive_lower_bound(spark, store):
    hourly.rebuild_hourly(store, readings_at_hours(spark, -150, 0, 0.5, 1, 30))
    assert rows(hourly.hourly_last_day(store.hourly, at(days=1)).select("hour")) == [
        (at(hours=30),),
        (at(hours=1),),
    ]
    assert len(rows(hourly.hourly_last_week(store.hourly, at(days=1)))) == 3


def test_upsert_latest_is_idempotent(spark, store):
    table = latest.latest_table(store)
    latest.upsert_latest(
        table,
        readings(
            spark,
            make_rows("device_name", ["old", "tied", None], time=at(hours=1), vdd=2),
        ),
    )
    batch = [("old", 0, 1), ("tied", 1, 1), (None, 1, 2), ("new", 0, 1)]
    batch_df = readings(
        spark,
        [
            {"device_name": name, "time": at(hours=hour), "vdd": vdd}
            for name, hour, vdd in batch
        ],
    )
    expected = [
        ("old", 2, "kept"),
        ("tied", 1, "updated"),
        (None, 2, "kept"),
        ("new", 1, "inserted"),
    ]
    for actions in (expected, [(*row[:2], "kept") for row in expected]):
        before_df = table.read()
        latest.upsert_latest(table, batch_df)
        assert_same_rows(
            latest.with_merge_actions(before_df, table.read()).select(
                "device_name", "vdd", "action"
            ),
            actions,
        )
    assert set(before_df.inputFiles()) == set(table.read().inputFiles())


def test_activity_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, store
):
    frames_df = spark.range(140_000).selectExpr(
        "timestamp_seconds(1704067200 + id div 10000 * 86400) AS time",
        "if(id % 5000 = 0, '', string(id % 5000 + id div 10000 * 100)) AS device_name",
        "'u' AS dev_eui",
        "if(id % 2 = 0, int(id), NULL) AS frame_counter",
    )
    table = activity.activity_table(store)
    for batch_df in (
        frames_df,
        frames_df,
        readings_at_hours(spark, -1, device_name=None),
        readings_at_hours(spark, -25, device_name=""),
    ):
        activity.merge_activity(table, batch_df)
    assert table.read().count() == 16
    actual = {
        (grain, start): counts
        for grain, start, *counts in rows(activity.activity_by_period(table.read()))
    }
    assert actual["day", date(2023, 12, 31)] == [1, 0, 0]
    assert actual["week", date(2023, 12, 25)] == [2, 1, 0]
    expected = {
        ("day", date(2024, 1, 3)): (20_000, 5000, 5000),
        ("week", date(2024, 1, 8)): (140_000, 5600, 35_000),
        ("all", date(2023, 12, 30)): (280_002, 6300, 70_000),
    }
    for period, (count, *distinct_counts) in expected.items():
        assert actual[period][0] == count
        assert all(
            abs(estimate - exact) <= 0.05 * exact
            for estimate, exact in zip(actual[period][1:], distinct_counts)
        )


def test_late_reading_splits_placement_interval(spark, store):
    store.append(
        readings_at_hours(spark, 0, 30, 30.5, 80).union(
            readings_at_hours(spark, 30, device_name="b")
        )
    )
    placements.rebuild_history(store)
    late_df = readings_at_hours(spark, 30.25, dev_place="")
    store.append(late_df)
    expected = [
        ("a", "roof", at(), at(hours=30), at(hours=30.25)),
        ("a", "", at(hours=30.25), at(hours=30.25), at(hours=30.5)),
        ("a", "roof", at(hours=30.5), at(hours=80), None),
        ("b", "roof", at(hours=30), at(hours=30), None),
    ]
    for _ in range(2):
        placements.merge_into_history(store, late_df)
        assert_same_rows(placements.history_table(store).read(), expected)
    assert_same_rows(placements.placement_history(store.readings.read()), expected)


def test_history_merge_preserves_placements_on_expired_days_and_returns_unmerged_rows(
    spark, store
):
    store.append(readings_at_hours(spark, 0, 9))
    placements.rebuild_history(store)
    drop_expired_days(store, at(days=3), timedelta(days=1))
    late_df = readings(
        spark,
        make_rows("device_name", ["a", "b"]),
        time=at(hours=5),
        dev_place="cellar",
    )
    store.append(late_df)
    assert rows(
        placements.merge_into_history(store, late_df).select("device_name")
    ) == [("a",)]
    expected = [
        ("a", "roof", at(), at(hours=9), None),
        ("b", "cellar", at(hours=5), at(hours=5), None),
    ]
    assert_same_rows(placements.history_table(store).read(), expected)
