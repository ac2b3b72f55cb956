"""Test that models beat their baselines on holdout days, avoid data leakage, and handle sparse training data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date
from meterlake.learning import advice, anomalies, forecasts, incidents
from meterlake.learning.signals import daily_signals
from meterlake.learning.store import ModelStore
from meterlake.operators.balances import hourly_totals
from meterlake.queries import models
from meterlake.queries.features import ML_HOURLY_BY_DISTRICT_SQL
from meterlake.queries.models import CUTOFF, WEEKLY_TRAINING
from meterlake.sources.datasets import read_core, read_table
from tests.support.builders import at, write_dataset
from tests.support.compare import assert_same_rows, collect_records, collect_rows

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture
def store(warehouse):
    return ModelStore(warehouse)


@pytest.fixture(scope="module")
def signals(spark, large_data):
    return daily_signals(read_core(spark, large_data), WEEKLY_TRAINING[0])


@pytest.fixture(scope="module")
def marks(spark, large_data):
    return read_table(spark, large_data, "incident_marks")


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def compute_relative_mae(forecast_df) -> float:
    actual, baseline, predicted = np.array(
        collect_rows(forecast_df, "actual", "baseline", "predicted")
    ).T
    return abs(predicted - actual).sum() / abs(baseline - actual).sum()


def triple_values_from_day(core, day: date):
    value = F.when(utc_date("ts") >= day, 3 * F.col("value")).otherwise(F.col("value"))
    return core._replace(measurements=core.measurements.withColumn("value", value))


def test_building_forecast_is_accurate_without_same_day_leakage(
    spark, store, medium_data
):
    core = read_core(spark, medium_data)
    day = CUTOFF + timedelta(days=2)
    original_df, perturbed_df = (
        forecasts.forecast_buildings(store, hourly_totals(dataset), CUTOFF)
        for dataset in (core, triple_values_from_day(core, day))
    )
    assert compute_relative_mae(original_df) < 0.3
    assert_same_rows(
        *(
            df.filter(utc_date("ts") <= day).drop("actual")
            for df in (original_df, perturbed_df)
        )
    )
    reported_ratios = [
        score / baseline
        for score, baseline in collect_rows(store.scores.read(), "score", "baseline")
    ]
    assert pytest.approx(compute_relative_mae(original_df)) in reported_ratios


def test_district_forecast_is_accurate_with_calibrated_prediction_interval(
    spark, medium_data
):
    forecast_df = models.forecast_district_consumption(spark, medium_data)
    assert compute_relative_mae(forecast_df) < 0.4
    in_interval = [
        lower <= actual <= upper
        for lower, actual, upper in collect_rows(
            forecast_df, "lower", "actual", "upper"
        )
    ]
    assert 0.7 < np.mean(in_interval) < 0.9


def test_signals_ignore_future_data(spark, small_data):
    core = read_core(spark, small_data)
    pre_cutoff_dfs = (
        daily_signals(dataset, CUTOFF).filter(F.col("day") < CUTOFF)
        for dataset in (core, triple_values_from_day(core, CUTOFF))
    )
    assert_same_rows(*pre_cutoff_dfs)


def test_incident_detection_is_accurate_without_label_leakage(store, signals, marks):
    detected_df = incidents.detect_incidents(store, signals, marks, CUTOFF)
    auc = area_under_roc(collect_rows(detected_df, "marked", "probability"))
    scores = {row["metric"]: row for row in collect_records(store.scores.read())}
    assert auc > 0.9 and scores["area_under_roc"]["score"] == pytest.approx(
        auc, abs=0.01
    )
    assert (
        scores["mean_squared_error"]["score"]
        < 0.5 * scores["mean_squared_error"]["baseline"]
    )
    no_future_labels_df = incidents.detect_incidents(
        store, signals, marks.filter(F.col("incident_day") < CUTOFF), CUTOFF
    )
    assert_same_rows(no_future_labels_df.drop("marked"), detected_df.drop("marked"))


def test_incident_classification_is_accurate(store, signals, marks):
    predictions = collect_rows(
        incidents.classify_incidents(store, signals, marks, CUTOFF),
        "kind",
        "predicted_kind",
    )
    assert (
        len(predictions) > 100
        and np.mean([kind == predicted for kind, predicted in predictions]) > 0.9
    )


@pytest.mark.parametrize("known, answer", [("kind = 'leak'", "leak"), ("false", None)])
def test_only_kinds_seen_in_training_are_predicted(
    store, signals, marks, known, answer
):
    filtered_marks_df = marks.filter(f"{known} OR incident_day >= '{CUTOFF}'")
    assert set(
        collect_rows(
            incidents.classify_incidents(store, signals, filtered_marks_df, CUTOFF),
            "predicted_kind",
        )
    ) == {(answer,)}


def test_risk_forecast_is_predictive_and_point_in_time_correct(
    store, signals, marks, tmp_path
):
    risk_df = incidents.forecast_risk(store, signals, marks, WEEKLY_TRAINING)
    assert area_under_roc(collect_rows(risk_df, "marked", "probability")) > 0.7
    assert all(
        timedelta() <= day - trained_on < timedelta(days=7)
        for day, trained_on in collect_rows(risk_df, "day", "trained_on")
    )
    model_folders = (tmp_path / "warehouse/models/incident_risk").iterdir()
    assert sorted(folder.name for folder in model_folders) == [
        str(trained_on) for trained_on in WEEKLY_TRAINING
    ]

    day = date(2025, 3, 13)
    known_marks_df = marks.filter(utc_date("marked_at") < day)
    masked_signals_df = signals.withColumn(
        "excess", F.when(F.col("day") < day, F.col("excess")).otherwise(1.0)
    )
    point_in_time_df = incidents.forecast_risk(
        store, masked_signals_df, known_marks_df, WEEKLY_TRAINING[:1]
    )
    assert_same_rows(
        *(
            df.filter(F.col("day") <= day).drop("marked")
            for df in (point_in_time_df, risk_df)
        )
    )


def test_anomaly_scores_detect_labeled_incident_days(signals, marks):
    incident_keys = set(collect_rows(marks, "building_code", "incident_day"))
    labeled_scores = [
        (row[:2] in incident_keys, row[3])
        for row in collect_rows(anomalies.score_days(signals))
    ]
    assert area_under_roc(labeled_scores) > 0.9


def test_clustering_small_dataset_assigns_one_cluster_per_building(spark, small_data):
    rows = collect_rows(
        models.cluster_consumption_profiles(spark, small_data),
        "building_code",
        "cluster",
    )
    assert (
        rows
        and len(dict(rows)) == len(rows)
        and {cluster for _, cluster in rows} <= {0, 1, 2, 3}
    )


def test_recommendations_identify_injected_faults_and_exclude_healthy_building(
    spark, tmp_path, caplog
):
    fault_offsets = {
        "SOUND": {},
        "LEAKY": {"SUPPLY": 1.0},
        "COLD": {"T2": 8.0},
        "STUCK": {},
        "MENDED": {"SUPPLY": 1.0},
    }
    baselines = {
        "SUPPLY": 6.0,
        "RETURN": 4.0,
        "CONSUMPTION": 2.0,
        "T1": 60.0,
        "T2": 40.0,
    }
    # A single reading with day and month swapped must not determine the current date.
    measurements = [("id", "SOUNDSUPPLY", at("2025-10-03"), 6.0, None)]
    for code, offsets in fault_offsets.items():
        for hour in range(240):
            is_faulty = 168 <= hour < 192 if code == "MENDED" else hour >= 216
            for metric, baseline in baselines.items():
                jitter = 0.0 if is_faulty and code == "STUCK" else 0.01 * (hour % 2)
                value = baseline + jitter + is_faulty * offsets.get(metric, 0.0)
                measurements.append(
                    (
                        "id",
                        code + metric,
                        at("2025-03-01") + timedelta(hours=hour),
                        value,
                        None,
                    )
                )
    dataset_path = write_dataset(
        tmp_path,
        buildings=[(code, code, None) for code in fault_offsets],
        itps=[(code, code, f"{code}_ITP") for code in fault_offsets],
        meters=[
            (code + metric, code, code + metric, metric, "")
            for code in fault_offsets
            for metric in baselines
        ],
        measurements=measurements,
    )
    recommendations = collect_records(
        models.dispatcher_recommendations(spark, dataset_path).orderBy("position")
    )
    assert {row["building_code"]: row["issue"] for row in recommendations} == {
        "LEAKY": "possible_leak",
        "COLD": "low_delta_t",
        "STUCK": "meter_fault",
        "MENDED": "possible_leak",
    }
    assert [row["position"] for row in recommendations] == [
        1,
        2,
        3,
        4,
    ] and recommendations[-1]["building_code"] == "MENDED"
    assert recommendations[-1]["advice"].startswith(
        f"{advice.ACTIONS['possible_leak']} On 2025-03-08 hot water use was 23.9 m3"
    )
    assert "1 readings are dated after 2025-03-10" in caplog.text
