"""Per-meter time series analysis: gaps, stuck values and counter increments.

The data can be heavily skewed by meter, so no window here spans all of a meter's readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import HOUR, SECOND
from meterlake.functions.numbers import is_finite
from meterlake.functions.vocabulary import CUMULATIVE_METRICS
from meterlake.plans.joins import join_summary
from meterlake.plans.ordering import ROWS_PER_SLICE, with_previous, with_time_slice
from meterlake.plans.sizing import materialize_if_large

# An interval is a gap when it exceeds both MIN_GAP and GAP_FACTOR times the meter's median interval.
MIN_GAP = HOUR
GAP_FACTOR = 1.5

# A meter is stuck when at least this many consecutive equal readings span at least this duration.
MIN_STUCK_READINGS = 3
MIN_STUCK_SPAN = 6 * HOUR


def reading_gaps(
    measurements: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Find gaps in each meter's readings, relative to the exact lower median of its intervals.

    The median is computed from a histogram of interval lengths. Distinct lengths sum to at most the
    meter's lifetime, so their count is bounded by sqrt(2 * lifetime in ticks). Only intervals longer
    than `MIN_GAP`, fewer than 24 per day, are kept as individual rows.
    """
    lagged = with_previous(
        measurements.select("meter_id", "ts"), "meter_id", ["ts"], rows_per_slice
    )
    length = F.col("length")
    histogram = (
        lagged.filter(F.col("previous").isNotNull())
        .withColumn("length", F.unix_micros("ts") - F.unix_micros("previous.ts"))
        .groupBy(
            "meter_id",
            "length",
            F.when(length > MIN_GAP, F.col("previous.ts")).alias("gap_start"),
        )
        .count()
    )
    cumulative_window = Window.partitionBy("meter_id").orderBy("length")
    meter_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    at_or_above_median = 2 * F.sum("count").over(cumulative_window) >= F.sum(
        "count"
    ).over(meter_window)
    return (
        histogram.withColumn("upper_half", F.when(at_or_above_median, length))
        .withColumn("usual", F.min("upper_half").over(meter_window))
        .filter((length > MIN_GAP) & (length > GAP_FACTOR * F.col("usual")))
        .select(
            "meter_id",
            "gap_start",
            F.timestamp_micros(F.unix_micros("gap_start") + length).alias("gap_end"),
            (F.col("usual") / SECOND).alias("usual_seconds"),
        )
    )


def stuck_runs(
    measurements: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Find long runs of consecutive equal values for each meter.

    Runs are first detected within time slices. Only those that touch a slice boundary or already meet
    the minimum span, a few per slice, are kept and merged across slices.
    """
    slice_window = Window.partitionBy("meter_id", "slice").orderBy("ts")
    meets_min_span = (
        F.unix_micros("last_ts") - F.unix_micros("first_ts") >= MIN_STUCK_SPAN
    )
    is_singleton = (
        (F.col("value") != F.col("before")) & (F.col("value") != F.col("after"))
    ).eqNullSafe(True)
    partial_runs = (
        with_time_slice(
            measurements.select("meter_id", "ts", "value"), "meter_id", rows_per_slice
        )
        .withColumns(
            {
                "before": F.lag("value").over(slice_window),
                "after": F.lead("value").over(slice_window),
            }
        )
        .filter(~is_singleton)
        .withColumn(
            "piece", F.count_if(F.col("value") != F.col("before")).over(slice_window)
        )
        .groupBy("meter_id", "slice", "piece")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("readings"),
            F.max("value").alias("value"),
            F.bool_or(F.col("before").isNull()).alias("opens"),
            F.bool_or(F.col("after").isNull()).alias("closes"),
        )
        .filter(F.col("opens") | F.col("closes") | meets_min_span)
    )
    meter_window = Window.partitionBy("meter_id").orderBy("slice", "piece")
    continues_run = F.col("opens") & F.col("value").eqNullSafe(
        F.lag("value").over(meter_window)
    )
    return (
        partial_runs.withColumn("starts_run", ~continues_run)
        .withColumn("run", F.count_if("starts_run").over(meter_window))
        .groupBy("meter_id", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.max("value").alias("value"),
        )
        .filter(meets_min_span & (F.col("readings") >= MIN_STUCK_READINGS))
        .drop("run")
    )


def counter_increments(
    meters: DataFrame, measurements: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return each finite cumulative reading with its increment over the previous one, flagging decreases as resets."""
    counters = meters.filter(F.col("metric").isin(*CUMULATIVE_METRICS)).select(
        "meter_id", F.col("external_code").alias("meter_code"), "metric"
    )
    columns = ("meter_code", "ts", "metric", "value")
    readings = materialize_if_large(
        join_summary(
            measurements.filter(is_finite("value")), counters, "meter_id"
        ).select(*columns)
    )
    delta = F.col("value") - F.col("previous.value")
    return with_previous(
        readings, "meter_code", ["ts", "value"], rows_per_slice
    ).select(
        *columns,
        F.col("previous.ts").alias("previous_ts"),
        F.when(delta >= 0, delta).alias("increment"),
        F.coalesce(delta < 0, F.lit(False)).alias("is_reset"),
    )
