"""Incident detection, classification and risk forecasting, using dispatchers' incident marks as labels."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date
from meterlake.learning.signals import EVENING_SIGNALS, SIGNALS
from meterlake.learning.store import ModelStore, Score
from meterlake.plans.scratch import materialize

# Most labels arrive within this delay; a more recent unlabelled day cannot yet be treated as a negative.
LABEL_DELAY = timedelta(days=2)
# A higher cardinality indicates that `kind` is free text rather than categorical.
MAX_KINDS = 100

_BUILDING_DAY_KEY = ["building_code", "day"]
_RISK_FEATURES = (*SIGNALS, *EVENING_SIGNALS, "incident_rate", "recent_incident")


def detect_incidents(
    store: ModelStore, signals: DataFrame, labels: DataFrame, cutoff: date
) -> DataFrame:
    """Train on days before `cutoff` and predict the `probability` that each remaining day had an incident."""
    dataset = signals.join(
        _get_labelled_days(labels), _BUILDING_DAY_KEY, "left"
    ).fillna({"marked": False})
    train_df = dataset.filter(F.col("day") < cutoff)
    model = store.train(
        "incident_detection",
        cutoff,
        _build_classifier(SIGNALS),
        _build_training_examples(train_df, SIGNALS),
    )
    predictions = _with_probability(
        model.transform(dataset.filter(F.col("day") >= cutoff))
    )
    store.report(
        "incident_detection", cutoff, *_evaluate_probabilities(predictions, train_df)
    )
    return predictions.select(*_BUILDING_DAY_KEY, "marked", "probability")


def classify_incidents(
    store: ModelStore, signals: DataFrame, labels: DataFrame, cutoff: date
) -> DataFrame:
    """Train on incidents before `cutoff` and predict the kind of each remaining incident.

    If a building has labels of several kinds on one day, the first one entered is used.
    """
    kinds_by_day = (
        labels.filter(F.col("kind").isNotNull())
        .groupBy("building_code", F.col("incident_day").alias("day"))
        .agg(F.min_by("kind", "mark_id").alias("kind"))
    )
    incidents = materialize(signals.join(kinds_by_day, _BUILDING_DAY_KEY))
    train_df = incidents.filter(F.col("day") < cutoff)
    test_df = incidents.filter(F.col("day") >= cutoff)
    kind_counts = train_df.groupBy("kind").count().orderBy(F.desc("count"), "kind")
    kinds = [row.kind for row in kind_counts.take(MAX_KINDS + 1)]
    if len(kinds) > MAX_KINDS:
        raise ValueError(f"The marks name more than {MAX_KINDS} kinds of incident")
    if not kinds:
        return test_df.select(
            *_BUILDING_DAY_KEY,
            "kind",
            F.lit(None).cast("string").alias("predicted_kind"),
        )

    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_kind", labels=kinds
    )
    examples = train_df.withColumn(
        "label", F.array_position(F.lit(kinds), F.col("kind")) - 1
    )
    predictions = store.train(
        "incident_kind", cutoff, _build_classifier(SIGNALS, decoder), examples
    ).transform(test_df)
    accuracy_exprs = (
        F.avg((F.col("kind") == pred).cast("int"))
        for pred in (F.col("predicted_kind"), kinds[0])
    )
    store.report(
        "incident_kind",
        cutoff,
        Score("accuracy", *predictions.agg(*accuracy_exprs, F.count("*")).first()),
    )
    return predictions.select(*_BUILDING_DAY_KEY, "kind", "predicted_kind")


def forecast_risk(
    store: ModelStore,
    signals: DataFrame,
    labels: DataFrame,
    training_dates: Sequence[date],
    forecast_days: DataFrame | None = None,
    marking_delay: timedelta = LABEL_DELAY,
) -> DataFrame:
    """Predict the incident `probability` as of the start of each day, from the first training date onward.

    A model is trained at each date on the labels available by then, and is used until the next training date.
    `forecast_days` adds (`building_code`, `day`) rows that have no readings yet. Days within `marking_delay` before
    a training date are excluded from training because most of their labels have not arrived; zero includes them.
    """
    features = materialize(
        _build_point_in_time_features(signals, labels, forecast_days)
    )
    day = F.col("day")
    cutoffs = sorted(training_dates)
    results = []
    for start, end in zip(cutoffs, [*cutoffs[1:], None]):
        is_known_incident = F.coalesce(F.col("known_on") <= start, F.lit(False))
        train_df = features.filter(day < start - marking_delay).withColumn(
            "marked", is_known_incident
        )
        model = store.train(
            "incident_risk",
            start,
            _build_classifier(_RISK_FEATURES),
            _build_training_examples(train_df, _RISK_FEATURES),
        )
        inference_df = features.filter(
            (day >= start) & (day < end) if end else day >= start
        )
        predictions = _with_probability(model.transform(inference_df))
        store.report(
            "incident_risk",
            start,
            *_evaluate_probabilities(predictions.filter("has_readings"), train_df),
        )
        results.append(
            predictions.select(
                *_BUILDING_DAY_KEY,
                F.lit(start).alias("trained_on"),
                "marked",
                "probability",
            )
        )
    return reduce(DataFrame.unionByName, results)


def _get_labelled_days(labels: DataFrame) -> DataFrame:
    """Return each labelled (building, day) with `known_on`, the first day that starts with the label available."""
    first_label_date = utc_date(F.min("marked_at"))
    day = F.col("incident_day")
    known_on = F.when(
        first_label_date.isNotNull(), F.date_add(F.greatest(first_label_date, day), 1)
    )
    return (
        labels.dropna(subset=["building_code", "incident_day"])
        .groupBy("building_code", day)
        .agg(F.lit(True).alias("marked"), known_on.alias("known_on"))
        .withColumnRenamed("incident_day", "day")
    )


def _build_point_in_time_features(
    signals: DataFrame, labels: DataFrame, forecast_days: DataFrame | None
) -> DataFrame:
    """Return the previous day's signals, the incident history and the current day's label per building and day.

    Each event is keyed by the first day it is available, so running totals cannot leak future data.
    """
    labelled_days = _get_labelled_days(labels)
    signal_cols = (*SIGNALS, *EVENING_SIGNALS)
    event_dfs = [
        signals.select(*_BUILDING_DAY_KEY, F.lit(True).alias("has_readings")),
        signals.select(
            "building_code", F.date_add("day", 1).alias("day"), *signal_cols
        ),
        labelled_days.select(
            "building_code",
            F.col("known_on").alias("day"),
            F.col("day").alias("incident"),
        ).dropna(),
    ]
    if forecast_days is not None:
        event_dfs.append(
            forecast_days.select(*_BUILDING_DAY_KEY, F.lit(False).alias("has_readings"))
        )
    timeline = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            event_dfs,
        )
        .groupBy(_BUILDING_DAY_KEY)
        .agg(
            *(F.zeroifnull(F.max(name)).alias(name) for name in signal_cols),
            F.max("has_readings").alias("has_readings"),
            F.count("incident").alias("incidents"),
            F.max("incident").alias("last_incident"),
        )
    )
    history_window = Window.partitionBy("building_code").orderBy("day")
    # Smooth with a prior of seven incident-free days so a building's first incident does not yield a rate near one.
    history_cols = {
        "incident_rate": F.sum("incidents").over(history_window)
        / (F.count_if("has_readings").over(history_window) + 7),
        "recent_incident": F.zeroifnull(
            1 / F.datediff("day", F.max("last_incident").over(history_window))
        ),
    }
    return (
        timeline.withColumns(history_cols)
        .filter(F.col("has_readings").isNotNull())
        .join(labelled_days, _BUILDING_DAY_KEY, "left")
        .fillna({"marked": False})
    )


def _build_classifier(feature_cols: Sequence[str], *extra_stages) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(
        probabilityCol="chances", regParam=0.005, maxIter=40, tol=1e-5
    )
    return Pipeline(stages=[assembler, regression, *extra_stages])


def _build_training_examples(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Select features and labels, adding one all-zero example per class so that a model can always be fitted."""
    zero_examples = df.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in feature_cols), F.col("id").alias("label")
    )
    return df.select(
        *feature_cols, F.col("marked").cast("long").alias("label")
    ).unionByName(zero_examples)


def _with_probability(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("probability", vector_to_array(F.col("chances"))[1])


def _evaluate_probabilities(predictions: DataFrame, train_df: DataFrame) -> list[Score]:
    """Return the ROC AUC (baseline: chance) and mean squared error (baseline: predicting the training base rate)."""
    label = F.col("marked").cast("double")
    base_rate = train_df.agg(F.avg(label)).first()[0] or 0.0
    mse_exprs = (
        F.avg((pred - label) ** 2) for pred in (F.col("probability"), base_rate)
    )
    mse, baseline_mse, n_rows, n_positives = predictions.agg(
        *mse_exprs, F.count("*"), F.count_if("marked")
    ).first()
    roc_auc = None
    if 0 < n_positives < n_rows:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        roc_auc = evaluator.evaluate(
            predictions.select("probability", label.alias("label"))
        )
    return [
        Score("area_under_roc", roc_auc, 0.5, n_rows),
        Score("mean_squared_error", mse, baseline_mse, n_rows),
    ]
