"""Forecasts, incident models and recommendations. Models use a time-based train/test split at a cutoff date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterlake.learning import advice, anomalies, forecasts, incidents, profiles
from meterlake.learning.signals import daily_signals
from meterlake.learning.store import ModelStore
from meterlake.operators.balances import hourly_totals
from meterlake.sources.datasets import read_core, read_table
from meterlake.sources.warehouse import create_warehouse_from_dataset

CUTOFF = date(2025, 3, 25)
WEEKLY_TRAINING = (date(2025, 3, 11), date(2025, 3, 18), CUTOFF)


def _store(spark: SparkSession, folder: str) -> ModelStore:
    return ModelStore(create_warehouse_from_dataset(spark, folder))


def _read_signals_and_labels(
    spark: SparkSession, folder: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    return daily_signals(read_core(spark, folder), cutoff), read_table(
        spark, folder, "incident_marks"
    )


def forecast_building_consumption(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return day-ahead hourly consumption forecasts per building, with actuals and a mean baseline."""
    return forecasts.forecast_buildings(
        _store(spark, folder), hourly_totals(read_core(spark, folder)), cutoff
    )


def forecast_district_consumption(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return day-ahead hourly demand forecasts per district, with an 80% prediction interval."""
    return forecasts.forecast_districts(
        _store(spark, folder), hourly_totals(read_core(spark, folder)), cutoff
    )


def detect_incidents(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the probability that a building had an incident on a day that has just ended."""
    return incidents.detect_incidents(
        _store(spark, folder), *_read_signals_and_labels(spark, folder, cutoff), cutoff
    )


def classify_incidents(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Classify each labelled incident as a leak, a meter fault or a temperature problem."""
    return incidents.classify_incidents(
        _store(spark, folder), *_read_signals_and_labels(spark, folder, cutoff), cutoff
    )


def forecast_incident_risk(
    spark: SparkSession,
    folder: str,
    training_dates: Sequence[date] = WEEKLY_TRAINING,
    label_delay: timedelta = incidents.LABEL_DELAY,
) -> DataFrame:
    """Forecast each building's day-ahead incident risk with a model retrained weekly.

    A day becomes a training example once it is `label_delay` old, by which time its labels are usually available.
    """
    signals, labels = _read_signals_and_labels(spark, folder, min(training_dates))
    return incidents.forecast_risk(
        _store(spark, folder),
        signals,
        labels,
        training_dates,
        marking_delay=label_delay,
    )


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unsupervised anomaly scores per building and day, comparable across building sizes."""
    return anomalies.score_days(daily_signals(read_core(spark, folder)))


def cluster_consumption_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buildings by daily consumption profile and return each building's cluster and distance from it."""
    return profiles.cluster_buildings(
        create_warehouse_from_dataset(spark, folder),
        hourly_totals(read_core(spark, folder)),
    )


def dispatcher_recommendations(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Rank recommended checks per district, with reasons, for the morning after the last day with broad data coverage."""
    labels = read_table(spark, folder, "incident_marks")
    return advice.recommend(
        _store(spark, folder), read_core(spark, folder), labels, day
    )
