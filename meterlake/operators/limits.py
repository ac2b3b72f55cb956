"""Plausible value ranges derived from historical data: sigma clipping per meter and percentiles per metric."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date
from meterlake.functions.numbers import TOLERANCE, is_finite
from meterlake.plans.joins import join_lookup
from meterlake.plans.scratch import materialize

CLIP_DEVIATIONS = 3.0
MAX_CLIPS = 10
# Floating-point error in the mean and standard deviation is a few ULPs of the largest value and can exceed TOLERANCE.
_RELATIVE_ROUNDING = 2.0**-46

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000


def clipped_statistics(measurements: DataFrame) -> DataFrame:
    """Compute each meter's mean and standard deviation after up to `MAX_CLIPS` iterations of sigma clipping.

    A meter's retained values always form one range, so each iteration is a single aggregation within its bounds.
    A meter's values are never collected in one task, and a value exactly on a bound is kept regardless of magnitude.
    """
    finite_values = measurements.filter(is_finite("value")).select("meter_id", "value")
    value, low, high, mean = map(F.col, ("value", "low", "high", "mean"))
    threshold = (
        CLIP_DEVIATIONS * F.col("stddev")
        + TOLERANCE
        + _RELATIVE_ROUNDING * F.greatest(-low, high)
    )
    has_outliers = (
        (low < high)
        & ((low < mean - threshold) | (high > mean + threshold))
        & is_finite(threshold)
    )
    clipped_bounds = F.greatest(low, mean - threshold).alias("low"), F.least(
        high, mean + threshold
    ).alias("high")
    agg_funcs = {
        "kept": F.count,
        "mean": F.avg,
        "stddev": F.stddev_pop,
        "low": F.min,
        "high": F.max,
    }
    agg_exprs = [func(value).alias(name) for name, func in agg_funcs.items()]

    stats, converged = (
        materialize(
            finite_values.groupBy("meter_id").agg(
                F.count("*").alias("total"), *agg_exprs
            )
        ),
        [],
    )
    while len(converged) < MAX_CLIPS and not stats.filter(has_outliers).isEmpty():
        converged.append(stats.filter(~has_outliers))
        bounds = stats.filter(has_outliers).select("meter_id", "total", *clipped_bounds)
        inliers = join_lookup(finite_values, bounds, "meter_id").filter(
            value.between(low, high)
        )
        stats = materialize(inliers.groupBy("meter_id", "total").agg(*agg_exprs))
    stats_by_round = (
        df.withColumn("rounds", F.lit(rounds))
        for rounds, df in enumerate([*converged, stats])
    )
    return reduce(DataFrame.unionByName, stats_by_round).select(
        "meter_id",
        "kept",
        (F.col("total") - F.col("kept")).alias("dropped"),
        "mean",
        "stddev",
        "rounds",
    )


def daily_percentiles(meters: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate percentiles of finite values per metric and UTC day."""
    approx_percentiles = F.percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        join_lookup(
            measurements.filter(is_finite("value")),
            meters.select("meter_id", "metric"),
            "meter_id",
        )
        .groupBy("metric", utc_date("ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            *(
                approx_percentiles[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )
