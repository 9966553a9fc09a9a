"""Tests for tables and the store: commit visibility, concurrency and recovery from interrupted writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from motelake.schema import (
    HOURLY_SCHEMA,
    INT,
    READING_COLUMNS,
    STRING,
    TIMESTAMP,
    make_schema,
)
from motelake.session import run_concurrently
from motelake.sources import files
from motelake.store import Mark, SensorStore, Table
from motelake.store.table import ConcurrentModificationError
from tests.building import EPOCH, arrivals, at, readings, make_rows, make_df
from tests.comparing import assert_same_rows, get_executed_plan, rows


def test_new_store_is_empty_with_expected_schemas(store):
    assert tuple(store.readings.read().columns) == READING_COLUMNS
    assert store.hourly.read().columns == HOURLY_SCHEMA.names
    assert rows(store.readings.read()) == rows(store.latest_readings()) == []


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SensorStore(spark, str(tmp_path))


def test_create_is_idempotent_and_append_keeps_duplicates(spark, store):
    input_df = readings(
        spark, make_rows("time", [EPOCH, at(), at(), at(days=1, microseconds=-1)])
    )
    store.append(input_df)
    initial_files = set(store.readings.read().inputFiles())
    reopened_store = SensorStore.create(spark, store.root)
    reopened_store.append(input_df.select(*reversed(input_df.columns)))
    assert_same_rows(store.readings.read(), rows(input_df) * 2)
    assert initial_files < set(store.readings.read().inputFiles())
    assert {folder.day for folder in store.readings.folders()} == {
        date(1970, 1, 1),
        date(2024, 1, 1),
    }


def test_latest_view_reflects_appends(spark, store):
    store.append(readings(spark, [{"vdd": 1}]))
    store.append(arrivals(spark, [{"time": at(hours=1), "temperature": 5.0}]))
    assert rows(store.latest_readings().select("temperature", "vdd")) == [(5.0, None)]


def test_append_rejects_null_time_and_schema_mismatch(spark, store):
    valid_df = readings(spark, [{}])
    for invalid_df in (
        valid_df.drop("vdd"),
        valid_df.withColumn("extra", F.lit(1)),
        valid_df.withColumn("vdd", F.lit("high")),
    ):
        with pytest.raises(ValueError, match="differ"):
            store.append(invalid_df)
    with pytest.raises(Exception, match="time must not be null"):
        store.append(readings(spark, [{}, {"time": None}]))
    assert store.readings.folders() == []


def test_append_with_mark_is_idempotent(spark, store):
    single_row_df = readings(spark, [{}])
    marks = [
        Mark("feed", 1),
        Mark("feed", 1),
        Mark("feed", 0),
        Mark("feed", 2),
        Mark("other"),
    ]
    assert [store.append(single_row_df, mark) for mark in marks] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert store.readings.read().count() == 3


def test_uncommitted_write_is_not_visible(spark, store, stopped_before_publishing):
    with stopped_before_publishing("sensor_data"):
        store.append(readings(spark, [{}]), Mark("feed"))
    assert rows(store.readings.read()) == []
    assert store.append(readings(spark, [{}]), Mark("feed"))
    assert sum("/data/" in path for path in store.readings.unlisted_paths()) == 1


def test_rewrite_preserves_concurrent_append_and_conflicts_with_concurrent_rewrite(
    spark, store
):
    table = store.readings
    store.append(readings(spark, [{"vdd": 1}]))
    original_folders = table.folders()
    rewrites = [table.write(table.read(original_folders)) for _ in range(2)]
    store.append(readings(spark, [{"vdd": 2}]))
    table.publish(rewrites[0], original_folders)
    with pytest.raises(ConcurrentModificationError):
        table.publish(rewrites[1], original_folders)
    assert_same_rows(table.read().select("vdd"), [(1,), (2,)])


def test_concurrent_replaces_of_empty_partition_conflict(spark, store):
    empty_snapshot = store.readings.folders()
    store.readings.replace(empty_snapshot, readings(spark, [{}]))
    with pytest.raises(ConcurrentModificationError):
        store.readings.replace(empty_snapshot, readings(spark, [{}]))


def test_concurrent_appends_all_commit(spark, store):
    run_concurrently(spark, *[lambda: store.append(readings(spark, [{}]))] * 4)
    assert store.readings.read().count() == 4


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, store):
    schema = make_schema(time=TIMESTAMP, key=STRING, value=INT)
    table = store.side_table("values", schema, "time")
    table.append(
        make_df(spark, schema, [(at(), None, 1), (at(), "", 2), (at(days=1), None, 3)])
    )
    second_day_folders = table.folders(lambda day: day == date(2024, 1, 2))
    table.upsert(
        make_df(spark, schema, [(at(), None, 10), (at(), "new", 11)]), ["time", "key"]
    )
    assert_same_rows(table.read().select("value"), [(10,), (11,), (2,), (3,)])
    assert set(second_day_folders) < set(table.folders())


def test_concurrent_write_to_same_section_does_not_duplicate_rows(spark, store):
    schema = make_schema(time=TIMESTAMP)
    table = store.side_table("values", schema, "time", "hour(time)")
    single_row_df = make_df(spark, schema, [(at(),)])

    def merge_after_concurrent_write(existing_df):
        table.overwrite(single_row_df)
        return existing_df.union(single_row_df)

    with pytest.raises(ConcurrentModificationError):
        table.revise(table.sections_of(single_row_df), merge_after_concurrent_write)
    table.upsert(single_row_df, ["time"])
    assert rows(table.read()) == [(at(),)]
    assert sum("/data/" in path for path in table.unlisted_paths()) == 2


def test_latest_version_is_resolved_without_listing_commit_history(
    spark, store, monkeypatch
):
    stale_table = Table(spark, store.readings.path)
    for position in range(45):
        store.readings.publish([], mark=Mark("feed", position))
    with monkeypatch.context() as patch:
        patch.delattr(files, "last_name")
        patch.delattr(files, "list_names")
        assert (
            stale_table.listing().version
            == Table(spark, stale_table.path).listing().version
            == 45
        )
    Path(stale_table.path, "pointer").write_text("torn")
    assert Table(spark, stale_table.path).listing().version == 45


def test_lookup_prunes_partitions_and_pushes_down_filters(spark, store):
    records = [
        {"time": at(hours=12 * step), "device_name": name}
        for step in range(8)
        for name in "aA"
    ]
    store.append(readings(spark, records))
    result_df = store.lookup(at(hours=36), at(days=3), device_name="a")
    assert_same_rows(
        result_df.select("time"), [(at(hours=36),), (at(hours=48),), (at(hours=60),)]
    )
    assert {Path(path).parent.name for path in result_df.inputFiles()} == {
        "chunk_date=2024-01-02",
        "chunk_date=2024-01-03",
    }
    assert "GreaterThanOrEqual(time" in get_executed_plan(result_df)
    assert rows(store.lookup(dev_place=None)) == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"})
    table = store.side_table("values", make_schema(time=TIMESTAMP, key=STRING), "time")
    table.append(
        spark.range(0, 20_000, 1, 8).selectExpr(
            "timestamp_seconds(0) AS time", "md5(string(id)) AS key"
        )
    )
    assert len(table.read().inputFiles()) > 3


@pytest.mark.parametrize(
    ("day", "expected_files"),
    [("id div 20000", 4), ("id % 20", 20)],
    ids=["log", "scattered"],
)
def test_large_append_shuffles_only_when_not_clustered_by_day(
    spark, store, day, expected_files
):
    times_df = spark.range(0, 40_000, 1, 4).selectExpr(
        f"timestamp_seconds(({day}) * 86400 + id) AS time"
    )
    input_df = times_df.crossJoin(F.broadcast(readings(spark, [{}]).drop("time")))
    original_conf = spark.conf.getAll
    store.append(input_df)
    assert len(store.readings.read().inputFiles()) == expected_files
    assert (
        store.readings.read().exceptAll(input_df).isEmpty()
        and store.readings.read().count() == 40_000
    )
    assert (
        store.readings.read(with_day=True)
        .filter("chunk_date != to_date(time)")
        .isEmpty()
    )
    assert spark.conf.getAll == original_conf
