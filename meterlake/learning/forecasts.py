"""Day-ahead forecasts of hourly consumption for buildings and districts.

Each forecast starts from the series' `typical` value: the median for that hour over the last twelve days of the
same type (weekday or weekend). A global linear model then predicts a correction from recent deviations.
All features are relative, so series of different scales can share the model, and all are computed from earlier
UTC days. Each series has one row per hour, which bounds the size of every window.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.numbers import bounded_ratio, finite_or_null, is_finite
from meterlake.learning.baselines import with_trailing_median
from meterlake.learning.store import ModelStore, Score
from meterlake.operators.balances import filter_metered_consumption
from meterlake.operators.features import district_features
from meterlake.plans.scratch import materialize

TYPICAL_DAYS = 12
RECENT_DAYS = 5
RANGE_COVERAGE = 0.8

_FEATURES = ["recent_shift", "last_deviation", "yesterday_deviation"]
_ERROR_RANGES_SCHEMA = "district_id string, low double, high double"


def forecast_buildings(
    store: ModelStore, hourly_totals: DataFrame, cutoff: date
) -> DataFrame:
    """Train on data before `cutoff` and forecast each building's metered hours from `cutoff` onward.

    `baseline` is the building's training mean, falling back to the global training mean for unseen buildings.
    """
    series = filter_metered_consumption(hourly_totals).select(
        "building_code", F.col("hour").alias("ts"), F.col("consumption").alias("actual")
    )
    features = _with_features(series, "building_code", cutoff)
    (global_mean,) = features.filter("training").agg(F.avg("actual")).first()
    features = features.withColumn(
        "baseline", F.coalesce("training_mean", F.lit(global_mean or 0.0))
    )
    forecasts = _fit_and_predict(
        store, "building_consumption", features, cutoff
    ).filter(~F.col("training"))
    store.report("building_consumption", cutoff, _mean_absolute_error(forecasts))
    return forecasts.select("building_code", "ts", "actual", "baseline", "predicted")


def forecast_districts(
    store: ModelStore, hourly_totals: DataFrame, cutoff: date
) -> DataFrame:
    """Train on data before `cutoff` and forecast each district's hours from `cutoff` onward, with prediction intervals.

    The interval covers the central `RANGE_COVERAGE` of the district's relative training errors. For a
    district with no error history, it runs from zero to twice the forecast.
    """
    series = district_features(hourly_totals).select(
        "district_id", "ts", F.col("sum_consumption").alias("actual")
    )
    features = _with_features(series.filter(is_finite("actual")), "district_id", cutoff)
    features = features.withColumn("baseline", F.zeroifnull("training_mean"))
    predictions = _fit_and_predict(store, "district_consumption", features, cutoff)

    predicted = F.col("predicted")
    ranges_table = store.warehouse.table(
        f"models/district_consumption/{cutoff}/error_ranges", _ERROR_RANGES_SCHEMA
    )
    quantile_levels = [(1 - RANGE_COVERAGE) / 2, (1 + RANGE_COVERAGE) / 2]
    quantiles = F.percentile_approx(
        _relative_deviation("actual", "predicted"), quantile_levels
    )
    ranges_table.overwrite(
        predictions.filter(F.col("training") & F.col("typical").isNotNull())
        .groupBy("district_id")
        .agg(
            F.least(quantiles[0], F.lit(0.0)).alias("low"),
            F.greatest(quantiles[1], F.lit(0.0)).alias("high"),
        )
    )
    error_ranges = ranges_table.read().withColumnRenamed("district_id", "range_of")
    bounds = {
        bound: F.coalesce(
            finite_or_null(
                predicted * (1 + F.coalesce(error_col, F.lit(default_error)))
            ),
            predicted,
        )
        for bound, error_col, default_error in (
            ("lower", "low", -1.0),
            ("upper", "high", 1.0),
        )
    }
    forecasts = (
        predictions.filter(~F.col("training"))
        .join(error_ranges, F.col("district_id").eqNullSafe(F.col("range_of")), "left")
        .withColumns(bounds)
    )
    mae = _mean_absolute_error(forecasts)
    (coverage,) = forecasts.agg(
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int"))
    ).first()
    store.report(
        "district_consumption",
        cutoff,
        mae,
        Score("range_coverage", coverage, RANGE_COVERAGE, mae.test_rows),
    )
    return forecasts.select(
        "district_id", "ts", "actual", "baseline", "predicted", *bounds
    )


def _relative_deviation(value_col: str, expected_col: str) -> Column:
    """Return the relative deviation, clipped to [-1, 1] so that a spike has no more influence than a doubling."""
    return bounded_ratio(F.col(value_col) - F.col(expected_col), expected_col, 1.0)


def _with_features(series: DataFrame, key_col: str, cutoff: date) -> DataFrame:
    calendar_cols = {
        "day_number": clock.periods_since_epoch("ts", clock.DAY),
        "hour_of_day": clock.utc_hour("ts"),
        "day_off": clock.is_weekend(clock.utc_date(clock.to_local_time("ts"))),
        "training": clock.utc_date("ts") < cutoff,
    }
    # Each (series, hour of day) partition has one row per day, so preceding rows are earlier days.
    hour_window = Window.partitionBy(key_col, "hour_of_day").orderBy("day_number")
    hour_day_type_window = Window.partitionBy(
        key_col, "hour_of_day", "day_off"
    ).orderBy("day_number")
    day_window = Window.partitionBy(key_col).orderBy("day_number")
    full_series_window = day_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    feature_cols = {
        "recent_shift": _relative_deviation("recent", "typical"),
        "last_deviation": F.lag("deviation").over(hour_window),
        "yesterday_deviation": F.avg("deviation").over(day_window.rangeBetween(-1, -1)),
        "training_mean": F.avg(F.when(F.col("training"), F.col("actual"))).over(
            full_series_window
        ),
    }
    return materialize(
        series.repartition(key_col)
        .withColumns(calendar_cols)
        .transform(
            with_trailing_median, "alike", "actual", hour_day_type_window, TYPICAL_DAYS
        )
        .transform(with_trailing_median, "recent", "actual", hour_window, RECENT_DAYS)
        .withColumn("typical", F.coalesce("alike", "recent"))
        .withColumn("deviation", _relative_deviation("actual", "typical"))
        .withColumns(feature_cols)
        .select(
            key_col, "ts", "actual", "training", "typical", "deviation", *feature_cols
        )
        .fillna(0.0, _FEATURES)
    )


def _fit_and_predict(
    store: ModelStore, model_name: str, df: DataFrame, cutoff: date
) -> DataFrame:
    columns = [*_FEATURES, "deviation"]
    # Add one all-zero example so that a model with no training history predicts the typical value.
    zero_example = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0).alias(column) for column in columns)
    )
    examples = df.filter("training").select(columns).dropna().unionByName(zero_example)
    regression = LinearRegression(
        labelCol="deviation", predictionCol="correction", regParam=1e-4, solver="normal"
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), regression]
    )
    corrected = finite_or_null(F.col("typical") * (1 + F.col("correction")))
    predicted = F.greatest(
        F.coalesce(corrected, finite_or_null(F.col("baseline"))), F.lit(0.0)
    )
    return (
        store.train(model_name, cutoff, pipeline, examples)
        .transform(df)
        .withColumn("predicted", predicted)
    )


def _mean_absolute_error(forecasts: DataFrame) -> Score:
    mae_exprs = (
        F.avg(F.abs(F.col(prediction_col) - F.col("actual")))
        for prediction_col in ("predicted", "baseline")
    )
    return Score(
        "mean_absolute_error", *forecasts.agg(*mae_exprs, F.count("*")).first()
    )
