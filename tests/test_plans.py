"""Test the workflows: SQL, named reports, exports, the dashboard, maintenance and the CLI."""

from __future__ import annotations

import csv
import json
import re
from datetime import date, timedelta

import pytest

from motelake.analytics.inventory import latest_readings
from motelake.cli import main
from motelake.maintenance.backup import RestoreNotConfirmed, list_backups
from motelake.maintenance.retention import drop_expired_days
from motelake.plans import dashboard, exports, recovery, reports, upkeep, views
from motelake.rollups.hourly import rebuild_hourly
from tests.building import EPOCH, arrivals, at, frame, readings, make_rows
from tests.comparing import assert_same_rows, get_executed_plan, rows


def test_sql_reads_current_tables_and_saved_views(spark, store):
    store.save_view("frozen", "SELECT * FROM a_mistake")
    store.save_view("cold", "SELECT device_name FROM frozen")
    store.save_view(
        "frozen", "SELECT * FROM latest_sensor_readings WHERE temperature < 0"
    )
    assert rows(views.run_sql(store, "SELECT * FROM cold")) == []
    df = readings(
        spark, make_rows("temperature", [None, -1.0, 5.0], time=at(days=3, minutes=80))
    )
    store.append(df)
    assert rows(views.run_sql(store, "SELECT * FROM cold")) == [("a",)]
    assert_same_rows(spark.table("latest_sensor_readings"), latest_readings(df))
    assert rows(spark.sql("SELECT reading_count FROM daily_summary")) == [(3,)]
    buckets = ", ".join(
        f"time_bucket('{width}', time)"
        for width in ("15 minutes", "1 hour", "1 day", "1 week")
    )
    assert rows(spark.sql(f"SELECT DISTINCT {buckets} FROM sensor_data")) == [
        (at(days=3, minutes=75), at(days=3, hours=1), at(days=3), at())
    ]
    with pytest.raises(Exception, match="fixed length"):
        spark.sql("SELECT time_bucket('1 month', time) FROM sensor_data").collect()


def test_time_bucket_accepts_intervals_and_rejects_invalid_widths(spark):
    views.register_readings(readings(spark, [{"time": at(days=3, minutes=100)}]))
    expected_by_width = {
        "INTERVAL '15 minutes'": at(days=3, minutes=90),
        "INTERVAL 1 HOUR": at(days=3, hours=1),
        "INTERVAL '1 week'": at(),
        "INTERVAL '1 hour 20 minutes'": at(days=3, minutes=80),
        "make_dt_interval(0, 0, 45)": at(days=3, minutes=90),
    }
    buckets = ", ".join(f"time_bucket({width}, time)" for width in expected_by_width)
    assert rows(spark.sql(f"SELECT {buckets} FROM sensor_data")) == [
        tuple(expected_by_width.values())
    ]
    for width in (
        "'soon'",
        "'0 hours'",
        "NULL",
        "INTERVAL '-1' HOUR",
        "INTERVAL '1' MONTH",
    ):
        with pytest.raises(Exception, match="fixed length"):
            spark.sql(f"SELECT time_bucket({width}, time) FROM sensor_data").collect()


def test_view_can_depend_on_newer_view_and_broken_view_does_not_block_queries(store):
    views.save_view(store, "older", "SELECT 1 AS n")
    views.save_view(store, "newer", "SELECT 2 AS n")
    views.save_view(store, "older", "SELECT n + 1 AS n FROM newer")
    for name, statement in (
        ("newer", "SELECT * FROM older"),
        ("newer", "SELECT 2 AS m"),
        ("sensor_data", "SELECT 1"),
    ):
        with pytest.raises(ValueError):
            views.save_view(store, name, statement)
    assert rows(views.run_sql(store, "SELECT * FROM older")) == [(3,)]

    store.drop_view("newer")
    assert rows(views.run_sql(store, "SELECT count(*) FROM sensor_data")) == [(0,)]
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        views.run_sql(store, "SELECT * FROM older")
    views.save_view(store, "older", "SELECT 4")
    assert rows(views.run_sql(store, "SELECT * FROM older")) == [(4,)]


def test_time_range_prunes_date_partitions(spark, store):
    store.append(
        readings(spark, make_rows("time", [at(hours=12 * step) for step in range(8)]))
    )
    df = views.run_sql(
        store,
        "SELECT sum(reading_count) FROM daily_summary",
        {"sensor_data": (at(hours=60), None)},
    )
    assert rows(df) == [(3,)]
    assert {re.search("chunk_date=([0-9-]+)", path)[1] for path in df.inputFiles()} == {
        "2024-01-03",
        "2024-01-04",
    }
    with pytest.raises(ValueError, match="no table"):
        views.run_sql(store, "SELECT 1", {"sensors": (at(), None)})


def test_sql_export_supports_arbitrary_columns_and_preserves_row_order(
    spark, store, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store.append(
        readings(spark, make_rows("vdd", [step * 7 % 30 for step in range(30)]))
    )
    statement = "SELECT vdd AS `a.b`, array(vdd) AS nested, NULL AS nothing FROM sensor_data ORDER BY vdd DESC"
    assert (
        main([store.root, "sql", statement, "--csv", str(tmp_path / "out")], spark) == 0
    )
    paths = sorted((tmp_path / "out").glob("*.csv"))
    exported_rows = [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(paths) > 1
    assert exported_rows == [
        {"a.b": f"{vdd}", "nested": f"[{vdd}]", "nothing": ""}
        for vdd in range(29, -1, -1)
    ]


def test_export_uses_requested_start_as_only_lower_bound(spark, store, tmp_path):
    store.append(readings(spark, make_rows("time", [EPOCH, at(days=-1400), at()])))
    assert (
        main(
            [
                store.root,
                "export",
                "readings",
                str(tmp_path / "out"),
                "--start",
                "2019-01-01",
            ],
            spark,
        )
        == 0
    )
    lines = [
        line
        for path in (tmp_path / "out").glob("*.csv")
        for line in path.read_text().splitlines()[1:]
    ]
    assert sorted(line[:4] for line in lines) == ["2020", "2024"]


def test_reports_run_by_name(spark, store):
    store.append(readings(spark, [{"temperature": 1.0, "vdd": 3000}]))
    rebuild_hourly(store)
    report_dfs = {
        name: reports.run_report(store, name, at(hours=1)) for name in reports.REPORTS
    }
    expected_counts = {
        "stats": 5,
        "devices": 1,
        "latest": 1,
        "chunks": 1,
        "hourly": 1,
        "temp": 1,
        "battery": 1,
    }
    assert {
        name: len(rows(report_dfs[name])) for name in expected_counts
    } == expected_counts
    assert rows(report_dfs["hourly_temperature"]) == [(at(), "a", 1.0)]
    assert (
        reports.run_report(store, "hourly_temperature", at(days=2)).inputFiles() == []
    )
    with pytest.raises(ValueError, match="no report"):
        reports.run_report(store, "weather")


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#",
        "\0",
        "null",
        "é",
    ]
    df = readings(
        spark,
        [{"time": at()}, *({"device_name": text, "dev_place": text} for text in texts)],
        time=at(microseconds=1),
        temperature=0.1 + 0.2,
    )
    exported_df = exports.export_readings_csv(df, str(tmp_path / "out"), since=at())
    assert_same_rows(
        exported_df,
        [(at(microseconds=1), text, text, 0.1 + 0.2, None) for text in texts],
    )
    places = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            places += [row["dev_place"] for row in csv.DictReader(file)]
    assert sorted(places) == sorted(text or "" for text in texts)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_readings_csv(df, str(tmp_path / "out"))


def test_daily_export_is_sorted_by_day_across_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    unsorted_df = readings(
        spark, make_rows("time", [at(days=day * 7 % 30) for day in range(30)])
    )
    exports.export_daily_csv(unsorted_df, str(tmp_path / "out"))
    paths = sorted((tmp_path / "out").glob("*.csv"))
    days = [
        row["day"][:10]
        for path in paths
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(paths) > 1
    assert days == [f"2024-01-{day:02d}" for day in range(1, 31)]


def test_gateway_map_export_writes_geojson_sites_and_centre(spark, tmp_path):
    df = readings(
        spark,
        make_rows("gateway_latitude", [10.0, 10.0, 20.0]),
        gateway_id="g",
        gateway_longitude=5.0,
    )
    exports.export_gateway_map(df, str(tmp_path / "map"))
    sites, centre = (
        [
            json.loads(line)
            for path in tmp_path.glob(f"map/{subdir}/*.json")
            for line in path.read_text().splitlines()
        ]
        for subdir in ("sites", "centre")
    )
    assert sorted(site["geometry"]["coordinates"] for site in sites) == [
        [5.0, 10.0],
        [5.0, 20.0],
    ]
    assert centre == [{"center_latitude": 15.0, "center_longitude": 5.0}]


def test_dashboard_breaks_ties_by_displayed_columns(spark, store, tmp_path):
    store.append(readings(spark, [{"dev_place": None, "temperature": 1.0}]))
    payloads = [
        {"temperature": 4, "dewpoint": 1, "vdd": 3400},
        {"temperature": 4, "dewpoint": 2, "vdd": 3300},
    ]
    (tmp_path / "a.log").write_text(
        "\n".join(frame(at(minutes=5), object=payload) for payload in payloads)
    )
    dashboard_df = dashboard.log_to_dashboard(str(tmp_path / "a.log"), store)
    assert rows(dashboard_df) == [
        ("a", at(minutes=5), None, 4.0, None, 3300, 3, 3, 3.0)
    ]


def test_dashboard_scans_one_column_for_counts_and_latest_partition_for_tie_breaking(
    spark, store, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    store.append(readings(spark, make_rows("time", [at(days=day) for day in range(5)])))
    rebuild_hourly(store)
    plan = get_executed_plan(dashboard.device_dashboard(store))
    scans = re.findall(r"FileIndex\((\d+) paths.*ReadSchema: struct<(.*)>", plan)
    assert [columns for num_paths, columns in scans if num_paths != "1"] == [
        "device_name:string"
    ] and len(scans) == 3


def test_frame_without_timestamp_is_rolled_up_after_retention(spark, store, tmp_path):
    store.append(readings(spark, [{}]))
    drop_expired_days(store, at(days=400))
    (tmp_path / "a.log").write_text('{"deviceName":"clockless"}')
    dashboard_df = dashboard.log_to_dashboard(str(tmp_path / "a.log"), store)
    assert rows(dashboard_df.select("device_name", "time", "hour_readings")) == [
        ("clockless", EPOCH, 1)
    ]


def test_late_arriving_batch_is_loaded_exactly_once(
    spark, store, tmp_path, stopped_before_publishing
):
    backup_root = str(tmp_path / "backups")
    first, second = (
        arrivals(spark, [{"time": at(hours=11, minutes=59 - n), "vdd": n}], 9 - n)
        for n in range(2)
    )
    with stopped_before_publishing("sensor_data"):
        upkeep.run_maintenance(store, at(hours=12), arrivals=second)
    upkeep.run_maintenance(store, at(hours=12), arrivals=first, backup_root=backup_root)
    for hour in (13, 14):
        upkeep.run_maintenance(
            store, at(hours=hour), arrivals=first.union(second), backup_root=backup_root
        )
    assert_same_rows(store.readings.read().select("vdd"), [(0,), (1,)])

    [only_backup] = list_backups(spark, backup_root)
    with pytest.raises(RestoreNotConfirmed):
        recovery.restore_and_catch_up(only_backup, store.root, first.union(second))
    recovered_df = recovery.restore_and_catch_up(
        only_backup, store.root, first.union(second), confirm=True
    )
    assert rows(recovered_df) == [(date(2024, 1, 1), 1, False, 1, 2, 2)]
    upkeep.run_maintenance(store, at(hours=36), backup_root=backup_root)
    assert len(list_backups(spark, backup_root)) == 2


def test_maintenance_is_idempotent_after_interruption(
    spark, store, tmp_path, stopped_before_publishing
):
    as_of = at(days=20, hours=12)
    backup_root = str(tmp_path / "backups")
    store.append(readings(spark, make_rows("time", [at(), at(days=10)])))
    rebuild_hourly(store)
    incoming_df = arrivals(
        spark,
        [
            {"time": at(days=10), "arrived_at": as_of},
            {"time": at(days=20, hours=10)},
            {
                "time": at(days=20, hours=11),
                "arrived_at": as_of + timedelta(microseconds=1),
            },
        ],
    )
    options = {
        "arrivals": incoming_df,
        "backup_root": backup_root,
        "keep": timedelta(days=15),
    }
    with stopped_before_publishing("compactions"):
        upkeep.run_maintenance(store, as_of, **options)
    older = [
        (date(2024, 1, 1), "dropped", 0, 1),
        (date(2024, 1, 11), "compacted", 2, 1),
    ]
    for _ in range(2):
        assert_same_rows(
            upkeep.run_maintenance(store, as_of, **options),
            [*older, (date(2024, 1, 21), "fresh", 1, 1)],
        )
    assert len(list_backups(spark, backup_root)) == 1
    next_run_df = upkeep.run_maintenance(
        store, as_of + timedelta(hours=1), arrivals=incoming_df
    )
    assert_same_rows(next_run_df, [*older, (date(2024, 1, 21), "fresh", 2, 2)])


def test_cli_end_to_end_from_import_to_restore(spark, tmp_path, capsys):
    def run_cli(*args: object) -> tuple[int, str]:
        exit_code = main([str(tmp_path / "store"), *map(str, args)], spark)
        return exit_code, "".join(capsys.readouterr())

    log_path = tmp_path / "a.log"
    log_path.write_text(f"{frame()}\nnot a frame\n")
    assert run_cli("report", "stats") == (
        1,
        f"error: There is no table at {tmp_path}/store/sensor_data.\n",
    )
    assert run_cli("init") == (0, "")
    exit_code, output = run_cli("import", log_path, "--stop-on-error")
    assert exit_code == 1 and "stopped" in output
    exit_code, output = run_cli(
        "import", log_path, "--load-id", "monday", "--update-rollup"
    )
    assert exit_code == 0 and "50.0" in output
    backup_path = run_cli("backup", tmp_path / "backups")[1].splitlines()[0]
    assert "2024-01-01" in run_cli("retain", "--days", 1, "--as-of", "2024-02-01")[1]
    assert run_cli("restore", backup_path)[0] == 1
    assert "records=1" in run_cli("restore", backup_path, "--confirm")[1]
    assert (
        "|1 " in run_cli("sql", "SELECT sum(reading_count) FROM sensor_data_hourly")[1]
    )


def test_cli_updates_and_recovers_shared_hourly_rollup(spark, store, tmp_path, capsys):
    def run_cli(*args: object) -> str:
        assert main([store.root, *map(str, args)], spark) == 0
        return capsys.readouterr().out

    def get_rollup_counts() -> list[tuple]:
        return rows(
            reports.run_report(store, "hourly", at(hours=9)).select("reading_count")
        )

    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text(frame())
    run_cli("follow", tmp_path / "logs", tmp_path / "log checkpoint")
    backup_path = run_cli("backup", tmp_path / "backups").splitlines()[0]
    arrivals(
        spark, make_rows("arrived_at", [at(), at(hours=9)]), dev_place=None
    ).write.parquet(str(tmp_path / "inbox"))
    run_cli("follow-arrivals", tmp_path / "inbox", tmp_path / "arrival checkpoint")
    assert get_rollup_counts() == [(2,)]
    run_cli("backfill")
    assert get_rollup_counts() == [(3,)]
    run_cli("recover", backup_path, tmp_path / "inbox", "--confirm")
    assert get_rollup_counts() == [(3,)] and "reclaimable_bytes" in run_cli("storage")
