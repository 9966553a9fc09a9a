"""Tests for the import jobs. All log lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from motelake.ingest import radio
from motelake.ingest.importer import (
    ImportStopped,
    import_lines,
    import_log,
    merge_lines,
    get_quarantine_table,
)
from motelake.ingest.repeats import deduplicate
from motelake.operators import joins
from motelake.schema import LOG_LINE_SCHEMA
from motelake.sources.files import list_names
from motelake.sources.logs import read_log
from motelake.store import Mark, SensorStore
from tests.building import at, frame, make_log_lines, readings, make_rows, make_df
from tests.comparing import assert_same_rows, get_executed_plan, records, rows


def test_lines_are_numbered_per_file_across_splits(
    spark, tmp_path_factory, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long.log": 700, "short one.log": 3, "packed.log.gz": 50}
    for name, count in line_counts.items():
        content = "".join(
            f"{number if number % 5 else ''}\r\n" for number in range(1, count + 1)
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    store = SensorStore.create(spark, str(tmp_path_factory.mktemp("store")))
    assert records(import_log(str(tmp_path), store).counters())[0][
        "total_lines"
    ] == sum(line_counts.values())
    expected = [
        (number, str(number))
        for count in line_counts.values()
        for number in range(count + 1)
        if number % 5
    ]
    assert_same_rows(
        get_quarantine_table(store).read().select("line_id", "line"), expected
    )


def test_import_scans_source_once_without_caching_or_leftover_checkpoints(
    spark, store, tmp_path, monkeypatch
):
    (tmp_path / "a.log").write_text(f"{frame()}\n\n{{\n")
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda line: read_count.add(1) or line)
    lines_df = read_log(spark, str(tmp_path / "a.log")).withColumn(
        "line", counting_udf("line")
    )
    monkeypatch.setattr(type(lines_df), "persist", None)
    assert rows(import_lines(lines_df, store, update_rollup=True).counters()) == [
        (3, 1, 1, 33.33)
    ]
    assert read_count.value == 3
    assert not any(
        name.startswith("passing")
        for name in list_names(spark, spark.sparkContext.getCheckpointDir())
    )


def test_import_raises_on_missing_log(store, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        import_log(str(tmp_path / "missing.log"), store)


def test_quarantines_bad_lines_without_dropping_valid_rows(store, tmp_path):
    lines = [
        frame().encode(),
        b"",
        b"{",
        frame().encode(),
        b'{"deviceName":"\xff"}',
        b'{"fCnt":"many"}',
    ]
    (tmp_path / "a.log").write_bytes(b"\n".join(lines))
    report = import_log(str(tmp_path / "a.log"), store)
    assert rows(report.counters()) == [(6, 2, 3, 33.33)]
    assert rows(report.devices()) == [("a", None, 2)]
    quarantined_df = get_quarantine_table(store).read().select("line_id", "reason")
    assert_same_rows(
        quarantined_df, [(3, "bad_json"), (5, "bad_json"), (6, "bad_value")]
    )


def test_retry_with_same_mark_completes_import_idempotently(
    spark, store, stopped_before_publishing
):
    lines_df = make_log_lines(spark, [frame(), "{"])
    options = {"mark": Mark("monday"), "update_rollup": True}
    with stopped_before_publishing("rejected_lines"):
        import_lines(lines_df, store, **options)
    assert (
        records(import_lines(lines_df, store, **options).counters())[0]["imported"] == 0
    )
    assert [
        table.read().count()
        for table in (store.readings, get_quarantine_table(store), store.hourly)
    ] == [1, 1, 1]


@pytest.mark.parametrize("id_step", [1, 30_000])
def test_stop_on_error_commits_only_full_batches_before_first_bad_line(
    spark, tmp_path, id_step
):
    store = SensorStore.create(spark, str(tmp_path), track_origin=True)
    line_by_kind = {"v": frame(), ".": "", "X": "{"}
    files = {
        "clean": "vvvv.vv",
        "early": "vvv.Xvvvv",
        "exact": "vv.vvXv",
        "late": "vvvv.vvvv..vvvXvvX",
        "first": "Xv",
    }
    input_rows = [
        (i * id_step, name, line_by_kind[kind])
        for name, kinds in files.items()
        for i, kind in enumerate(kinds)
    ]
    with pytest.raises(ImportStopped, match="4 log file") as exc_info:
        import_lines(
            make_df(spark, LOG_LINE_SCHEMA, input_rows),
            store,
            stop_on_error=True,
            batch_size=4,
        )
    assert_same_rows(
        exc_info.value.report.files.select(
            "log_file", "status", "first_bad_line_id", "imported"
        ),
        [
            ("clean", "loaded", None, 6),
            ("early", "stopped", 4 * id_step, 0),
            ("exact", "stopped", 5 * id_step, 4),
            ("late", "stopped", 14 * id_step, 8),
            ("first", "stopped", 0, 0),
        ],
    )
    stored_rows = rows(store.readings.read().select("log_file", "line_id"))
    assert len(stored_rows) == 18
    assert sorted(
        line_id // id_step for name, line_id in stored_rows if name == "late"
    ) == [0, 1, 2, 3, 5, 6, 7, 8]


def test_merge_inserts_each_new_frame_once(spark, store):
    store.append(readings(spark, [{"dev_eui": "u", "frame_counter": 1}] * 2 + [{}]))
    lines_df = make_log_lines(
        spark,
        [
            frame(devEUI="u", fCnt=1),
            frame(),
            frame(devEUI="u", fCnt=2, deviceName="first"),
            frame(devEUI="u", fCnt=2, deviceName="second"),
            frame(devEUI="U", fCnt=1),
            frame(at(days=1)),
            "{",
        ],
    )
    assert_same_rows(merge_lines(lines_df, store).select("line_id"), [(3,), (5,), (6,)])
    assert rows(merge_lines(lines_df, store)) == []
    assert (
        store.readings.read().count(),
        get_quarantine_table(store).read().count(),
    ) == (6, 1)


def test_imports_radio_records_as_readings(spark, store, tmp_path):
    record = {
        "addr": "0a",
        "rssi": -90,
        "snr": -8,
        "fcount": 1,
        "volt": 4100,
        "freq": 2479000000,
    }
    record |= {"cr": "4/5", "sf": None}
    lines = [
        json.dumps({**record, "timestamp": text})
        for text in ("2024-01-01T02:00:00+01:00", "2024-01-01", None)
    ]
    (tmp_path / "trial.log").write_text("\n".join([*lines, "noise"]))
    radio.import_radio_records(
        radio.read_radio_log(spark, str(tmp_path / "trial.log")), store
    )
    [stored_row] = records(store.readings.read())
    assert {name: value for name, value in stored_row.items() if value is not None} == {
        "time": at(hours=1),
        "device_name": "0a",
        "rssi": -90,
        "lora_snr": -8.0,
        "frequency": 2479000000,
        "frame_counter": 1,
        "vdd": 4100,
        "raw_object": '{"cr":"4/5"}',
    }
    assert radio.get_radio_quarantine_table(store).read().count() == 3


def test_deduplicate_groups_consecutive_rows_within_five_seconds(spark):
    input_rows = make_rows(
        "time", [at(seconds=second) for second in (-2, 3, 8, 13.000001)], rssi=-50
    )
    input_rows += [{"time": at(seconds=-2), "rssi": -40}, {"time": at(seconds=-2)}] + [
        {"frame_counter": None}
    ] * 2
    deduped_df = deduplicate(
        readings(spark, input_rows, dev_eui="u", frame_counter=7)
    ).select("time", "rssi", "copies")
    assert_same_rows(
        deduped_df,
        [(at(seconds=-2), -40, 5), (at(seconds=13.000001), -50, 1)]
        + [(at(), None, 1)] * 2,
    )


@pytest.mark.parametrize("sieve_bits", [19, 1], ids=["roomy sieve", "crowded sieve"])
def test_unique_readings_skip_shuffle_join_above_broadcast_limit(
    spark, configure, monkeypatch, sieve_bits
):
    configure({joins.BROADCAST_LIMIT_SETTING: "0"})
    monkeypatch.setattr(joins, "_SIEVE_BITS", sieve_bits)
    input_rows = [
        {"frame_counter": number} for number in [*range(300), *range(100), None, None]
    ]
    deduped_df = deduplicate(readings(spark, input_rows, dev_eui="u"))
    expected = [(number, 2 if number < 100 else 1) for number in range(300)] + [
        (None, 1)
    ] * 2
    assert_same_rows(deduped_df.select("frame_counter", "copies"), expected)
    anti_joins = [
        plan_node
        for plan_node in get_executed_plan(deduped_df).splitlines()
        if "LeftAnti" in plan_node
    ]
    assert anti_joins and all(
        "BroadcastHashJoin" in plan_node for plan_node in anti_joins
    )
