"""Test the models against brute-force results on synthetic readings and against held-out recorded readings."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date

import numpy as np
import pytest

from motelake.models import (
    climate_clusters,
    clipping,
    faults,
    forecast,
    queries,
    regression,
    signal_risk,
)
from motelake.sources import dataset
from motelake.sources.csv_files import REPORT_DIR_CONF_KEY
from tests.building import EPOCH, at, readings, make_rows
from tests.comparing import assert_same_rows, data_dir, records, rows


def test_battery_life_forecast_fits_linear_trend_to_daily_means(spark):
    daily_voltages = {
        "draining": [3400, 3390, 3380],
        "flat": [3000, 3000, 3000],
        "spent": [3210, 3200, 3190],
        "new": [3400, 3300],
    }
    data = [
        {"dev_eui": dev_eui, "time": at(days=day), "vdd": vdd}
        for dev_eui, voltages in daily_voltages.items()
        for day, vdd in enumerate(voltages)
        for _ in range(1 + 5 * day)
    ]
    assert_same_rows(
        regression.battery_life_forecast(
            readings(spark, [*data, {"dev_eui": "new", "time": EPOCH, "vdd": 1}])
        ),
        [
            ("draining", 3, date(2024, 1, 3), -10.0, 3380.0, 18.0),
            ("flat", 3, date(2024, 1, 3), 0.0, 3000.0, None),
            ("spent", 3, date(2024, 1, 3), -10.0, 3190.0, 0.0),
        ],
    )


def test_path_loss_model_recovers_known_parameters(spark):
    def make_row(km: float, rssi: int, gateway_id: str) -> dict:
        return {
            "dev_latitude": math.degrees(km / 6371),
            "rssi": rssi,
            "gateway_id": gateway_id,
        }

    data = [
        make_row(km, rssi + noise, "g")
        for km, rssi in [(0.1, -50), (1, -80), (10, -110)]
        for noise in (-2, 2) * 2
    ]
    data += [make_row(51, 0, "g"), make_row(0.005, 0, "g")] + [
        make_row(1, -80, "one distance")
    ] * 12
    shared_coordinates = {
        "dev_longitude": 0.0,
        "gateway_latitude": 0.0,
        "gateway_longitude": 0.0,
    }
    model = regression.path_loss_model(readings(spark, data, **shared_coordinates))
    assert_same_rows(model, [("g", 12, -80.0, 3.0, 2.0)])


def reference_sigma_clip(values: list[float], max_rounds: int) -> tuple:
    retained, rounds = values, 0
    while rounds < max_rounds and len(set(retained)) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, rounds = inliers, rounds + 1
    final_stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        len(retained),
        len(values) - len(retained),
        rounds,
        statistics.mean(retained),
        final_stddev,
    )


@pytest.mark.parametrize("levels_per_task", [200_000, 100])
def test_sigma_clipping_matches_brute_force(spark, levels_per_task):
    rng = random.Random(1)
    samples = {
        "noisy": [rng.uniform(19, 21) for _ in range(300)] + [85.0, -40.0, 1e12],
        "endless": [0.0] * 200 + [10.0**power for power in range(14)],
        "stuck": [21.1] * 40 + [85.0],
        "": [5.0],
    }
    data = [
        {"device_name": name, "temperature": temp}
        for name, temps in samples.items()
        for temp in [*temps, None]
    ]
    baseline_df = clipping.clipped_baseline(
        readings(spark, data), levels_per_task=levels_per_task
    )
    assert_same_rows(
        baseline_df,
        [(name, *reference_sigma_clip(temps, 10)) for name, temps in samples.items()],
    )


def test_forecast_follows_daily_cycle_and_ignores_outliers_and_future_readings(spark):
    def cycle(hour: int) -> float:
        return 10 + 5 * math.sin(hour * math.pi / 12)

    data = [
        {"time": at(hours=hour), "temperature": 85.0 if hour == -10 else cycle(hour)}
        for hour in range(-72, 0)
    ]
    data += [
        {**row, "temperature": cycle(hour), "device_name": "sparse"}
        for hour, row in enumerate(data, -72)
    ][::2]
    data += [
        {"time": at(days=-1), "temperature": 7.0, "device_name": "once"},
        {"time": at(), "temperature": -40.0},
    ]
    data += [
        {"time": at(days=-1, seconds=-1), "temperature": 7.0, "device_name": "gone"}
    ]
    forecast_rows = rows(forecast.forecast_temperature(readings(spark, data), at()))
    predictions = {(name, hour): value for name, hour, value, *_ in forecast_rows}
    assert len(forecast_rows) == 72
    for hour in range(24):
        assert predictions["a", at(hours=hour)] == pytest.approx(cycle(hour))
        assert predictions["sparse", at(hours=hour)] == pytest.approx(
            cycle(hour), abs=0.2
        )
        assert predictions["once", at(hours=hour)] == 7.0


def test_forecast_outperforms_both_baselines_on_held_out_readings(spark):
    data_path = data_dir("sf0.01")
    forecast_df = forecast.forecast_temperature(
        dataset.sensor_data(spark, data_path), dataset.FORECAST_TIME
    )
    eval_df = forecast.with_actuals(
        forecast_df, dataset.incoming_readings(spark, data_path), dataset.FORECAST_TIME
    )
    [errors] = records(forecast.forecast_errors(eval_df))
    assert errors["measured_hours"] > 100
    assert errors["forecast_error"] < min(
        0.75 * errors["flat_error"], errors["repeat_error"]
    )


def readings_with_curves(spark, curves: np.ndarray):
    data = [
        {
            "dev_place": f"{place:03d}",
            "time": at(hours=hour),
            "temperature": float(value),
        }
        for place, curve in enumerate(curves)
        for hour, value in enumerate(curve)
    ]
    return readings(spark, [*data, {"dev_place": "incomplete", "temperature": 1.0}])


def test_clusters_converge_with_lower_inertia_than_mean_temperature_bins(spark):
    rng = np.random.default_rng(2)
    curves = rng.normal(15, 4, (61, 1)) + rng.uniform(0, 12, (61, 1)) * np.sin(
        np.arange(24) * np.pi / 12
    )
    result = climate_clusters.cluster_places(readings_with_curves(spark, curves))
    _, means, labels, distances = map(np.array, zip(*sorted(rows(result.places))))
    assert means == pytest.approx(curves.mean(axis=1))
    expected_centroids = np.array(
        [curves[labels == label].mean(axis=0) for label in range(4)]
    )
    assert np.array(result.centres) == pytest.approx(expected_centroids)
    assert distances == pytest.approx(
        np.linalg.norm(curves[:, None] - np.array(result.centres), axis=2).min(axis=1)
    )
    bins = np.array_split(curves[np.argsort(means)], 4)
    assert (distances**2).sum() < sum(
        ((members - members.mean(axis=0)) ** 2).sum() for members in bins
    )


def test_clustering_raises_when_not_converged(spark):
    curves = (
        np.outer(np.resize([-9, 9], 40), np.sin(np.arange(24) * np.pi / 12))
        + np.arange(40)[:, None] / 100
    )
    with pytest.raises(climate_clusters.ClusterConvergenceError):
        climate_clusters.cluster_places(
            readings_with_curves(spark, curves[:-2]), max_passes=0
        )


def test_error_metrics_and_centroids_are_written_to_report_dir(
    spark, tmp_path, configure
):
    configure({REPORT_DIR_CONF_KEY: str(tmp_path)})
    for query in (
        queries.temperature_forecast,
        queries.place_climate_clusters,
        queries.poor_signal_risk,
    ):
        query(spark, data_dir("sf0.001"))
    counts = {
        path.name.split("-")[0]: spark.read.csv(str(path), header=True).count()
        for path in tmp_path.iterdir()
    }
    assert counts == {"forecast_errors": 1, "cluster_curves": 4 * 24, "risk_errors": 1}


@pytest.mark.parametrize(
    "levels", [[], [0.1] * 5, [0.1] * 9 + [7.0], [0.1] * 20 + [7.0, 8.0, 9.0]]
)
def test_one_cluster_per_distinct_curve_when_at_most_k_curves(spark, levels):
    result = climate_clusters.cluster_places(
        readings_with_curves(spark, np.outer(levels, np.ones(24)))
    )
    places = rows(result.places)
    assert {label for _, _, label, _ in places} == set(range(len(set(levels))))
    assert [distance for *_, distance in places] == pytest.approx([0] * len(levels))


def test_risk_falls_back_from_link_to_device_to_global_rate(spark, store):
    history = make_rows("rssi", [-110] * 98, gateway_id="far") + make_rows(
        "rssi", [-60] * 98, gateway_id=None
    )
    history += make_rows("rssi", [None] * 196, device_name=None)
    model = signal_risk.fit_risk_model(store, readings(spark, history))
    test_rows = [
        *make_rows("rssi", [-1, -120], gateway_id="far"),
        {},
        {"gateway_id": "new"},
        {"device_name": "new"},
    ]
    scored_df = signal_risk.score_risk(
        model, readings(spark, [{**row, "x": i} for i, row in enumerate(test_rows)])
    )
    risks, baselines = zip(
        *rows(scored_df.orderBy("x").select("risk", "baseline_risk"))
    )
    assert risks == pytest.approx([1, 1, 0, 0.5, 0.25], abs=0.01)
    assert risks[0] == risks[1]
    assert baselines == (1.0, 1.0, 0.0, 0.25, 0.25)


def test_risk_defaults_to_one_half_without_history(spark, store):
    model = signal_risk.fit_risk_model(store)
    assert rows(
        signal_risk.score_risk(model, readings(spark, [{}])).select("risk")
    ) == [(0.5,)]


def test_risk_model_outperforms_baseline_on_held_out_readings(spark, store):
    path = data_dir("sf0.01")
    model = signal_risk.fit_risk_model(store, dataset.sensor_data(spark, path))
    [errors] = records(
        signal_risk.risk_errors(
            signal_risk.score_risk(model, dataset.incoming_readings(spark, path))
        )
    )
    assert errors["model_error"] < errors["baseline_error"]


def test_injected_faults_rank_highest_with_correct_cause(spark):
    rng = random.Random(3)
    injected = {
        5: ({"temperature": 20.0}, {"temperature_swing"}),
        15: ({"x": 60, "z": 5}, {"tilt"}),
        25: ({"rssi": -120}, {"signal_strength"}),
    }
    data = []
    for day in range(90):
        offset = 5 if day == 35 else rng.uniform(-5, 5)
        # Humidity falls as temperature rises, except on day 35: each value is normal, but the combination is anomalous.
        humidity = 60 + 4 * (offset if day == 35 else -offset)
        for hour in range(0, 24, 3):
            base = {
                "temperature": 20 + offset + hour / 6,
                "humidity": humidity,
                "x": 0,
                "y": 1,
                "z": 63,
                "rssi": -80,
            }
            data.append(
                {"time": at(days=day, hours=hour), **base, **injected.get(day, [{}])[0]}
            )
    data += [
        {"device_name": "measures nothing"},
        {"device_name": None},
        {"time": EPOCH},
    ]
    ranked = sorted(
        records(faults.fault_scores(readings(spark, data))),
        key=lambda row: row["fault_rank"],
    )
    causes = {
        **{day: cause for day, (_, cause) in injected.items()},
        35: {"temperature_level", "humidity_level"},
    }
    assert [row["fault_rank"] for row in ranked] == list(range(1, 92))
    assert all(
        row["main_cause"] in causes[(row["day"] - at().date()).days]
        for row in ranked[:4]
    )
    last = ranked[-1]
    assert (last["device_name"], last["fault_score"], last["main_cause"]) == (
        "measures nothing",
        0.0,
        None,
    )


def test_fault_scores_flag_always_stuck_sensor_but_not_relocation(spark):
    data = []
    for hour in range(0, 20 * 24, 3):
        place, base_temp = ("office", 20) if hour < 15 * 24 else ("cold room", -18)
        data.append(
            {
                "time": at(hours=hour),
                "dev_place": place,
                "temperature": base_temp + hour % 24 / 12,
            }
        )
        data.append(
            {"time": at(hours=hour), "device_name": "stuck", "temperature": 21.1}
        )
    scores = rows(
        faults.fault_scores(readings(spark, data)).select("device_name", "fault_score")
    )
    assert {(name, score > 5) for name, score in scores} == {
        ("a", False),
        ("stuck", True),
    }


def test_low_battery_and_temperature_spike_with_null_place_outrank_relocation(spark):
    faulty = {
        10: {"vdd": 2000},
        20: {"dev_place": None, "temperature": 85},
        25: {"dev_place": "x", "temperature": 85},
    }
    data = []
    for hour in range(0, 40 * 24, 3):
        day = hour // 24
        place, base_temp = ("office", 20) if day < 34 else ("cold room", -18)
        # The battery drains and is replaced after 30 days.
        reading = {
            "dev_place": place,
            "temperature": base_temp,
            "vdd": 3600 - day % 30 * 8,
        } | faulty.get(day, {})
        data.append(
            {
                **reading,
                "time": at(hours=hour),
                "temperature": reading["temperature"] + hour % 24 / 12,
            }
        )
    ranked = sorted(
        records(faults.fault_scores(readings(spark, data))),
        key=lambda row: row["fault_rank"],
    )
    causes = {(row["day"] - at().date()).days: row["main_cause"] for row in ranked[:3]}
    assert causes == {
        10: "battery_level",
        20: "temperature_level",
        25: "temperature_level",
    }
    assert ranked[3]["fault_score"] < 5
