"""Tests for compaction, retention, storage reports and backups, verified against the files on disk."""

from __future__ import annotations

import json
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from motelake.maintenance import backup, compaction, retention, storage
from motelake.rollups.hourly import rebuild_hourly
from motelake.rollups.latest import latest_table
from motelake.schema import INT, make_schema
from motelake.store import Mark, SensorStore
from tests.building import EPOCH, at, readings, make_df
from tests.comparing import assert_same_rows, records, rows

AS_OF = at(days=9)
OLD_DAYS = [date(1970, 1, 1), date(2024, 1, 1), date(2024, 1, 2)]
RECENT_DAY = date(2024, 1, 3)


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Build a store with four days of readings and an hourly rollup, and return its root path and rows.

    The readings are loaded in two batches and include duplicates and nulls.
    """
    store = SensorStore.create(spark, str(tmp_path_factory.mktemp("template")))
    times = [EPOCH, at(), at(hours=5), at(days=2, microseconds=-1), at(days=2)]
    input_df = readings(
        spark,
        [
            {"time": time, "device_name": name}
            for time in times
            for name in ("b", None, "a", "")
        ],
    )
    for batch_id in range(2):
        store.append(input_df, Mark("feed", batch_id))
    rebuild_hourly(store)
    return store.root, rows(input_df) * 2


@pytest.fixture
def history(store, template) -> list[tuple]:
    """Populate the test's store with a copy of the template store and return its readings."""
    root, stored_rows = template
    shutil.copytree(root, store.root, dirs_exist_ok=True)
    return stored_rows


def list_partition_files(table, day: date | None = None) -> list[Path]:
    folders = table.folders(lambda partition_day: day in (None, partition_day))
    return sorted(Path(urlparse(uri).path) for uri in table.read(folders).inputFiles())


def get_partition_bytes(table, day: date | None = None) -> int:
    return sum(path.stat().st_size for path in list_partition_files(table, day))


def test_compaction_rewrites_old_partitions_and_preserves_rows(
    store, history, stopped_before_publishing
):
    recent_files = list_partition_files(store.readings, RECENT_DAY)
    size_before = get_partition_bytes(store.readings, OLD_DAYS[1])
    with stopped_before_publishing("sensor_data"):
        compaction.compact_old_days(store, AS_OF)
    assert rows(storage.compression_report(store)) == []

    assert compaction.compact_old_days(store, AS_OF) == OLD_DAYS
    assert compaction.compact_old_days(store, AS_OF) == []
    assert_same_rows(store.readings.read(), history)
    assert list_partition_files(store.readings, RECENT_DAY) == recent_files

    [compacted_file] = map(
        pq.ParquetFile, list_partition_files(store.readings, OLD_DAYS[1])
    )
    assert compacted_file.metadata.row_group(0).column(0).compression == "ZSTD"
    file_rows = rows(compacted_file.read(["device_name", "time"]))
    assert file_rows == [
        (name, at(hours=hour)) for name in (None, "", "a", "b") for hour in (5, 5, 0, 0)
    ]

    report = records(storage.compression_report(store))
    size_after = get_partition_bytes(store.readings, OLD_DAYS[1])
    assert [row["chunk_date"] for row in report] == OLD_DAYS[::-1]
    assert [
        report[1][name] for name in ("readings", "before_bytes", "after_bytes")
    ] == [16, size_before, size_after]
    assert report[1]["compression_ratio_percent"] == pytest.approx(
        100 - 100 * size_after / size_before, abs=0.005
    )


def test_compaction_splits_large_partition_by_device(
    spark, store, monkeypatch, configure
):
    monkeypatch.setattr(compaction, "_GROUP_BYTES", 1000)
    store.append(
        readings(
            spark,
            [{"time": at(minutes=i), "device_name": str(i % 20)} for i in range(200)],
        )
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    compaction.compact_old_days(store, AS_OF)
    names_per_file = [
        rows(pq.ParquetFile(path).read(["device_name"]))
        for path in list_partition_files(store.readings)
    ]
    assert len(names_per_file) > 2
    assert all(names == sorted(names) for names in names_per_file)
    assert (
        sum(map(len, names_per_file)),
        sum(len(set(names)) for names in names_per_file),
    ) == (200, 20)


def test_late_data_marks_partition_for_recompaction(spark, store, history):
    compaction.compact_old_days(store, AS_OF)
    store.append(readings(spark, [{}]))
    report = records(storage.chunk_report(store))
    assert [row["compacted"] for row in report] == [False, True, False, True]
    assert [row["readings"] for row in report] == [8, 8, 17, 8]
    for row in report:
        assert row["size_bytes"] == get_partition_bytes(
            store.readings, row["start_date"]
        )
        assert row["end_date"] == row["start_date"] + timedelta(days=1)
        assert row["compressed"] == (row["size"] if row["compacted"] else None)
    assert compaction.compact_old_days(store, AS_OF) == [OLD_DAYS[1]]


def test_compacting_late_data_does_not_rewrite_base_file(
    spark, store, history, monkeypatch
):
    monkeypatch.setattr(compaction, "_MAX_ADDITIONS", 2)
    compaction.compact_old_days(store, AS_OF)
    [base_file], file_counts = list_partition_files(store.readings, OLD_DAYS[1]), []
    for _ in range(3):
        store.append(readings(spark, [{}]))
        compaction.compact_old_days(store, AS_OF)
        assert base_file in list_partition_files(store.readings)
        file_counts.append(len(list_partition_files(store.readings, OLD_DAYS[1])))
    assert file_counts == [2, 3, 2]
    day_stats = records(storage.compression_report(store))[1]
    assert (day_stats["readings"], day_stats["after_bytes"]) == (
        19,
        get_partition_bytes(store.readings, OLD_DAYS[1]),
    )


def test_small_files_are_merged_only_once(spark, store, history):
    assert compaction.merge_small_files(store.readings, at_least=3) == 0
    assert compaction.merge_small_files(store.readings, at_least=2) == 8
    assert len(list_partition_files(store.readings)) == 4
    assert_same_rows(store.readings.read(), history)
    store.append(readings(spark, [{}]))
    assert compaction.merge_small_files(store.readings, at_least=2) == 0


def test_store_is_intact_without_reclaimable_paths(spark, store, history, tmp_path):
    compaction.compact_old_days(store, AS_OF)
    rebuild_hourly(store)
    reclaimable_paths = set(storage.list_reclaimable_paths(store))

    def ignore_reclaimable(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{folder}/{name}" in reclaimable_paths]

    vacuumed_store = SensorStore.create(
        spark,
        str(shutil.copytree(store.root, tmp_path / "tidy", ignore=ignore_reclaimable)),
    )
    assert sorted(
        Path(vacuumed_store.readings.path, "data").rglob("*.parquet")
    ) == list_partition_files(vacuumed_store.readings)
    assert_same_rows(vacuumed_store.readings.read(), history)
    assert rows(storage.compression_report(vacuumed_store)) == rows(
        storage.compression_report(store)
    )
    assert not vacuumed_store.append(readings(spark, [{}]), Mark("feed", 1))


def test_retention_drops_only_fully_expired_partitions(store, history):
    retained_files = list_partition_files(
        store.readings, OLD_DAYS[2]
    ) + list_partition_files(store.readings, RECENT_DAY)
    dropped_folders = {
        str(path.parent)
        for path in set(list_partition_files(store.readings)) - set(retained_files)
    }
    rollup_files = list_partition_files(store.hourly)
    report_df = retention.apply_retention(
        store, at(days=8, hours=23), keep=timedelta(days=7)
    )
    expected_dropped = [(OLD_DAYS[0], True, 8, 0), (OLD_DAYS[1], True, 16, 0)]
    assert_same_rows(
        report_df,
        [*expected_dropped, (OLD_DAYS[2], False, 8, 8), (RECENT_DAY, False, 8, 8)],
    )
    assert (
        list_partition_files(store.readings),
        list_partition_files(store.hourly),
    ) == (sorted(retained_files), rollup_files)
    assert {
        path for path in storage.list_reclaimable_paths(store) if "/data/" in path
    } == dropped_folders
    assert (
        retention.drop_expired_days(store, at(days=8, hours=23), keep=timedelta(days=7))
        == []
    )


def test_maintenance_handles_min_date_partition(spark, store):
    store.append(readings(spark, [{"time": datetime.min}, {}]))
    assert compaction.compact_old_days(store, AS_OF) == [date.min, OLD_DAYS[1]]
    assert rows(storage.table_report(store).drop("size")) == [
        ("sensor_data", "time", 2, 2, 2),
        ("sensor_data_hourly", "hour", 0, 0, 0),
    ]
    assert rows(storage.chunk_report(store).select("start_date", "compacted"))[-1] == (
        date.min,
        True,
    )
    assert_same_rows(
        retention.apply_retention(store, AS_OF),
        [(date.min, True, 1, 0), (OLD_DAYS[1], False, 1, 1)],
    )


def test_storage_reports_list_tables_with_on_disk_sizes(store, history):
    sizes = [get_partition_bytes(store.readings), get_partition_bytes(store.hourly)]
    total_size = f"{(sum(sizes) + 512) // 1024} kB"
    assert rows(storage.storage_report(store)) == [
        ("sensor_data", 40, 4, sizes[0], total_size),
        ("sensor_data_hourly", 20, 4, sizes[1], total_size),
    ]
    assert rows(storage.table_stats(store)) == [
        ("Total Records", "40"),
        ("Date Range", "1970-01-01 to 2024-01-03"),
        ("Days of Data", "19725"),
        ("Unique Devices", "3"),
        ("Database Size", total_size),
    ]


def test_database_size_includes_reclaimable_files(store, history):
    initial_bytes = get_partition_bytes(store.readings)
    compaction.compact_old_days(store, AS_OF)
    compacted_bytes = get_partition_bytes(store.readings) - get_partition_bytes(
        store.readings, RECENT_DAY
    )
    retention.drop_expired_days(store, at(days=8), keep=timedelta(days=7))
    disk_bytes = sum(
        path.stat().st_size for path in Path(store.root).rglob("*.parquet")
    )
    assert rows(storage.table_stats(store))[-1] == (
        "Database Size",
        f"{(disk_bytes + 512) // 1024} kB",
    )
    assert_same_rows(
        storage.space_report(store),
        [
            (
                "sensor_data",
                get_partition_bytes(store.readings),
                initial_bytes + compacted_bytes - get_partition_bytes(store.readings),
            ),
            ("sensor_data_hourly", get_partition_bytes(store.hourly), 0),
        ],
    )


def test_reports_and_backup_handle_empty_store(store, tmp_path):
    assert [value for _, value in rows(storage.table_stats(store))] == [
        "0",
        None,
        None,
        "0",
        "0 bytes",
    ]
    assert (
        rows(storage.chunk_report(store))
        == rows(storage.compression_report(store))
        == []
    )
    store_backup = backup.backup_store(store, str(tmp_path / "backups"))
    assert [row[1:5] for row in rows(store_backup.summary())] == [
        (0, None, None, 0)
    ] * 2


def test_restore_reproduces_backed_up_state(
    spark, store, history, tmp_path, stopped_before_publishing
):
    store.save_view("names", "SELECT device_name FROM sensor_data")
    rollup_rows = rows(store.hourly.read())
    store_backup = backup.backup_store(store, str(tmp_path / "backups"), AS_OF)
    assert Path(store_backup.path).name.startswith("backup_20240110_000000_")
    backup_bytes = sum(
        path.stat().st_size
        for path in Path(store_backup.path, "sensor_data").glob("*.parquet")
    )
    assert rows(store_backup.summary())[0] == (
        "sensor_data",
        40,
        OLD_DAYS[0],
        RECENT_DAY,
        3,
        backup_bytes,
    )

    store.append(readings(spark, [{}, {"time": at(days=30)}]), Mark("feed", 2))
    rebuild_hourly(store)
    post_backup_table = store.side_table("later", make_schema(n=INT))
    post_backup_table.append(make_df(spark, "n int", [(1,)]))
    with pytest.raises(backup.RestoreNotConfirmed):
        backup.restore_store(spark, store_backup.path, store.root)
    assert store.readings.read().count() == 42

    with stopped_before_publishing("sensor_data_hourly"):
        backup.restore_store(spark, store_backup.path, store.root, confirm=True)
    for root in (store.root, str(tmp_path / "elsewhere")):
        report = backup.restore_store(spark, store_backup.path, root, confirm=True)
        restored_store = SensorStore(spark, root)
        assert report == backup.RestoreReport(40, OLD_DAYS[0], RECENT_DAY, 3, 2)
        assert_same_rows(restored_store.readings.read(), history)
        assert_same_rows(restored_store.hourly.read(), rollup_rows)
        assert restored_store.readings.listing().marks == {"feed": 1}
        assert restored_store.saved_views() == store.saved_views()
    assert rows(post_backup_table.read()) == []


def test_restore_preserves_compaction_state_and_reverts_views(
    spark, store, history, tmp_path
):
    compaction.compact_old_days(store, AS_OF)
    store.save_view("names", "SELECT device_name FROM sensor_data")
    views = store.saved_views()
    compression_stats = rows(storage.compression_report(store))
    store_backup = backup.backup_store(store, str(tmp_path / "backups"))
    store.save_view("names", "SELECT 1")
    store.save_view("newer", "SELECT 2")
    backup.restore_store(spark, store_backup.path, store.root, confirm=True)
    assert store.saved_views() == views
    assert rows(storage.compression_report(store)) == compression_stats
    assert compaction.compact_old_days(store, AS_OF) == []
    assert_same_rows(store.readings.read(), history)


def test_restore_to_new_location_preserves_empty_table_partitioning(
    spark, store, tmp_path
):
    partition_spec = latest_table(store).section_by
    store_backup = backup.backup_store(store, str(tmp_path / "backups"))
    backup.restore_store(
        spark, store_backup.path, str(tmp_path / "elsewhere"), confirm=True
    )
    restored_table = latest_table(SensorStore(spark, str(tmp_path / "elsewhere")))
    assert (restored_table.section_by, rows(restored_table.read())) == (
        partition_spec,
        [],
    )


def test_restore_rejects_incomplete_or_modified_backup(
    spark, store, history, tmp_path, monkeypatch
):
    root = tmp_path / "backups"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backup.files, "create_text", lambda *_: 1 / 0)
        backup.backup_store(store, str(root))
    [incomplete_dir] = root.iterdir()
    with pytest.raises(FileNotFoundError):
        backup.restore_store(spark, str(incomplete_dir), store.root, confirm=True)
    store_backup = backup.backup_store(store, str(root))
    assert backup.list_backups(spark, str(root)) == [store_backup.path]

    version = store.readings.listing().version
    for field, wrong_value in {
        "row_count": 41,
        "last_date": "2024-01-04",
        "devices": 2,
        "checksum": "0",
    }.items():
        manifest = json.loads(json.dumps(store_backup.manifest))
        manifest["tables"][0][field] = wrong_value
        (incomplete_dir / "manifest.json").write_text(json.dumps(manifest))
        with pytest.raises(backup.BackupMismatch):
            backup.restore_store(spark, str(incomplete_dir), store.root, confirm=True)
    assert store.readings.listing().version == version


def test_no_backup_is_created_for_unreadable_store(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "root", str(tmp_path / "unmounted"))
    with pytest.raises(FileNotFoundError):
        backup.backup_store(store, str(tmp_path / "backups"))
    assert backup.list_backups(spark, str(tmp_path / "backups")) == []


def test_latest_backup_never_expires(spark, store, tmp_path):
    root = str(tmp_path / "backups")
    paths = [backup.backup_store(store, root, at(days=day)).path for day in (0, 3, 4)]
    assert backup.list_expired_backups(spark, root, at(days=10)) == paths[:1]
    assert backup.list_expired_backups(spark, root, at(days=99)) == paths[:2]


def test_verify_backup_compares_rows_as_multisets(spark, store, tmp_path):
    unchanged, modified, duplicate = ({"time": at(days=day)} for day in range(3))
    store.append(
        readings(
            spark,
            [
                unchanged,
                {**modified, "x": 1},
                duplicate,
                duplicate,
                duplicate,
                {"time": at(days=3)},
            ],
        )
    )
    store_backup = backup.backup_store(store, str(tmp_path / "backups"))
    store.readings.overwrite(
        readings(
            spark, [unchanged, {**modified, "y": 1}, duplicate, {"time": at(days=4)}]
        )
    )
    assert [
        row[1:] for row in sorted(rows(backup.verify_backup(store_backup, store)))
    ] == [
        (1, 1, 0, 0, True),
        (1, 1, 1, 1, False),
        (3, 1, 2, 0, False),
        (1, 0, 1, 0, False),
        (0, 1, 0, 1, False),
    ]


def test_restore_splits_large_table_into_multiple_files(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(backup, "_PIECE_BYTES", 40_000)
    values_df = spark.range(0, 100_000, 1, 1).selectExpr("hash(id) AS value")
    table = store.side_table("values", make_schema(value=INT))
    table.append(values_df, arrange=lambda df: df)
    store_backup = backup.backup_store(store, str(tmp_path / "backups"))
    backup.restore_store(spark, store_backup.path, store.root, confirm=True)
    row_counts = [
        pq.read_metadata(path).num_rows for path in list_partition_files(table)
    ]
    assert sum(row_counts) == 100_000 and max(row_counts) < 25_000
    assert table.read().exceptAll(values_df).isEmpty()
