"""Test approximate results (samples, sketches and models) against their error bounds."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from sensorloom.operators import (
    battery,
    climate,
    fleet,
    latency,
    profile,
    warning_model,
)
from sensorloom.operators.keyed import union_all
from sensorloom.plans.readings import score_warnings, train_warning_model
from sensorloom.queries import predictions
from sensorloom.sources.parquet import read_table
from sensorloom.tables import SENSOR_LOGS, SENSOR_MESSAGES
from tests.support import (
    T0,
    assert_same_rows,
    dicts,
    frame,
    timestamp_at,
    sorted_tuples,
)

POINTS_SCHEMA = "device_id string, mean_temperature double, mean_humidity double"


def test_samples_are_uniform_deterministic_and_size_clamped(spark):
    df = spark.range(0, 1000, 1, 1)
    samples_df = union_all(
        *(profile.sample_rows(df, "id", 10, seed) for seed in range(100))
    )
    assert 440 <= samples_df.filter("id < 500").count() <= 560
    assert_same_rows(
        *(
            profile.sample_rows(input_df, "id", 10, seed=3)
            for input_df in (df, df.repartition(7))
        )
    )
    assert [
        profile.sample_rows(df, "id", size).distinct().count() for size in (0, 99)
    ] == [1, 10]


def test_percentiles_are_within_rank_error(spark):
    rng = random.Random(8)
    hourly_latencies = [
        [rng.lognormvariate(0, 2) for _ in range(60_000)],
        [3.0],
        [1.0] * 99 + [2.0],
    ]
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    rows = [
        {"arrival_ts": timestamp_at(3600 * hour + 3599), "processing_ms": value}
        for hour, latencies in enumerate(hourly_latencies)
        for value in latencies + invalid_values
    ]
    estimates = dicts(
        latency.compute_hourly_percentiles(frame(spark, SENSOR_MESSAGES, rows)),
        "hour_start",
    )
    for values, row in zip(map(np.array, hourly_latencies), estimates, strict=True):
        assert (row["message_count"], row["max_ms"]) == (len(values), values.max())
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert row[column] in values
            assert (
                (values < row[column]).mean() - 0.002
                <= quantile
                <= (values <= row[column]).mean() + 0.002
            )


def test_distinct_device_estimates_are_within_five_percent(spark):
    day_ids = {
        0: range(30_000),
        1: range(20_000, 45_000),
        7: range(44_000, 46_000),
        20: ["", " ", "a", "A", "a"],
    }
    rows = [
        {"device_id": str(device), "reading_ts": T0 + timedelta(day)}
        for day in day_ids
        for device in day_ids[day]
    ]
    logs_df = frame(spark, "device_id string, reading_ts timestamp_ntz", rows)
    estimates = dicts(fleet.estimate_reporting_devices(logs_df), "reading_date")
    duplicated_df = fleet.estimate_reporting_devices(
        logs_df.union(logs_df).repartition(5)
    )
    assert_same_rows(
        fleet.estimate_reporting_devices(logs_df.coalesce(1)),
        duplicated_df.drop("reading_count"),
    )
    for day, row in zip(day_ids, estimates, strict=True):
        weekly_ids = {
            device
            for other_day in day_ids
            if day - 6 <= other_day <= day
            for device in day_ids[other_day]
        }
        assert row["reading_count"] == len(day_ids[day])
        assert row["devices_1d"] == pytest.approx(len(set(day_ids[day])), rel=0.05)
        assert row["devices_7d"] == pytest.approx(len(weekly_ids), rel=0.05)


def test_battery_regression_starts_at_last_recharge(spark):
    levels = {
        "drains": [30, 20, 80, 70, 60],
        "steady": [33.33] * 5,
        "low": [18, 17, 16, 15, 14],
        "fresh": [9, 8, 7, 90, 89],
    }
    rows = [
        {
            "log_id": day,
            "device_id": device,
            "reading_ts": T0 - timedelta(days=5 - day),
            "battery_level": level,
        }
        for device in levels
        for day, level in enumerate([*levels[device], 255])
    ]
    forecast_df = battery.forecast_battery_drain(frame(spark, SENSOR_LOGS, rows), T0)
    draining_row, low_row, steady_row = sorted_tuples(forecast_df, *forecast_df.columns)
    assert draining_row == pytest.approx(("drains", 3, -10, 50, 3))
    assert low_row == pytest.approx(("low", 5, -1, 13, 0))
    assert steady_row == ("steady", 5, 0, pytest.approx(33.33), None)


def assert_converged(clustered_df, num_clusters):
    clusters = defaultdict(list)
    for row in dicts(clustered_df):
        centroid = (row["centre_temperature"], row["centre_humidity"])
        clusters[centroid, row["cluster_no"]].append(
            (row["mean_temperature"], row["mean_humidity"])
        )
    assert [cluster_no for _, cluster_no in sorted(clusters)] == list(
        range(1, num_clusters + 1)
    )
    for (centroid, _), points in clusters.items():
        assert math.dist(centroid, np.mean(points, axis=0)) <= 0.01
        for point in points:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, other) for other, _ in clusters) + 0.01
            )


def test_climate_clustering_converges_and_is_deterministic(spark, data_root):
    clustered_df = predictions.device_climate_clusters(spark, str(data_root / "sf0.01"))
    assert_converged(clustered_df, 5)
    repartitioned_df = read_table(spark, data_root / "sf0.01", SENSOR_LOGS).repartition(
        5
    )
    assert_same_rows(
        climate.cluster_climate_zones(
            climate.compute_climate_features(repartitioned_df)
        ),
        clustered_df,
    )


@pytest.mark.parametrize(
    "temperatures",
    [[1, 1, 1], [1, 2, 2, 3], [0] * 500 + [0.001, 0.002, 0.003, 0.004, 90]],
)
def test_few_or_near_duplicate_points_leave_no_empty_clusters(spark, temperatures):
    rows = [
        {"device_id": str(n), "mean_temperature": mean, "mean_humidity": 50}
        for n, mean in enumerate(temperatures)
    ]
    assert_converged(
        climate.cluster_climate_zones(frame(spark, POINTS_SCHEMA, rows)),
        min(5, len(set(temperatures))),
    )


def exact_auc(labels, scores):
    num_positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_warning_model_matches_newton_baseline_on_holdout(spark, data_root, tmp_path):
    logs_df = read_table(spark, data_root / "sf0.01", SENSOR_LOGS)
    evaluation = train_warning_model(
        logs_df, predictions.TRAINING_CUTOFF, str(tmp_path / "model")
    )

    labeled_pdf = (
        logs_df.filter("status IN ('warning', 'normal')").toArrow().to_pandas()
    )
    is_train = (labeled_pdf.reading_ts < predictions.TRAINING_CUTOFF).to_numpy()
    labels = (labeled_pdf.status == "warning").to_numpy()
    features = labeled_pdf[list(warning_model.FEATURE_COLUMNS)].astype(float)
    features = (
        ((features - features[is_train].mean()) / features[is_train].std())
        .fillna(0)
        .assign(intercept=1)
        .to_numpy()
    )
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features[is_train] @ weights))
        hessian = features[is_train].T * (probs * (1 - probs)) @ features[is_train]
        weights += 0.5 * np.linalg.solve(
            hessian, features[is_train].T @ (labels[is_train] - probs)
        )

    scored_pdf = evaluation.scores.dropna(subset="is_warning").toArrow().to_pandas()
    model_auc = exact_auc(
        scored_pdf.is_warning.to_numpy(), scored_pdf.warning_probability
    )
    assert (
        model_auc >= exact_auc(labels[~is_train], features[~is_train] @ weights) - 0.005
    )
    assert evaluation.area_under_roc == pytest.approx(model_auc, abs=0.005)
    rescored_df = score_warnings(
        logs_df.join(evaluation.scores, "log_id", "left_semi"), str(tmp_path / "model")
    )
    assert_same_rows(rescored_df, evaluation.scores)


@pytest.mark.parametrize(
    "statuses, expected",
    [(["normal", "WARNING", None], 0.5), (["normal"] * 3 + ["warning"], 0.25)],
)
def test_warning_model_handles_single_class_or_all_null_features(
    spark, tmp_path, statuses, expected
):
    rows = [{"reading_ts": T0, "status": status} for status in statuses] + [
        {"reading_ts": timestamp_at(1), "humidity": 5}
    ]
    evaluation = train_warning_model(
        frame(spark, SENSOR_LOGS, rows), timestamp_at(1), str(tmp_path / "model")
    )
    assert sorted_tuples(evaluation.scores, "is_warning", "warning_probability") == [
        (None, pytest.approx(expected))
    ]
    assert evaluation.area_under_roc is None


def test_auc_is_exact_for_thousands_of_distinct_scores(spark):
    scores = np.arange(6000) / 6000
    labels = np.arange(6000) % 6 >= 3
    rows = [
        {"is_warning": bool(label), "warning_probability": float(score)}
        for label, score in zip(labels, scores)
    ]
    scored_df = frame(spark, "is_warning boolean, warning_probability double", rows)
    assert warning_model.area_under_roc(scored_df) == pytest.approx(
        exact_auc(labels, scores), abs=1e-9
    )
