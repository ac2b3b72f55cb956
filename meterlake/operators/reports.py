"""Management reports on balances: monthly totals, top losses, reporting coverage and loading delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date, week_start
from meterlake.functions.numbers import is_finite
from meterlake.operators.balances import (
    FIGURES,
    VOLUMES,
    sum_columns,
    aggregate_totals,
    with_loss,
)
from meterlake.sources.datasets import Core

# 2^14 buckets give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def monthly_balances(core: Core) -> DataFrame:
    """Roll up monthly balances to the ITP, building, district and city levels."""
    hierarchy = ("district_id", "building_code", "itp_code")
    itp_totals = aggregate_totals(
        core, hierarchy, month=F.trunc(utc_date("ts"), "month")
    )
    level = (
        F.when(F.grouping("district_id") == 1, "city")
        .when(F.grouping("building_code") == 1, "district")
        .when(F.grouping("itp_code") == 1, "building")
        .otherwise("itp")
    )
    grouping_sets = [
        ["month", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    report = (
        itp_totals.filter(F.col("building_code").isNotNull())
        .groupingSets(grouping_sets, "month", *hierarchy)
        .agg(level.alias("level"), *sum_columns("readings", *VOLUMES))
    )
    return with_loss(report).select("month", "level", *hierarchy, "readings", *FIGURES)


def top_losses(core: Core, top_n: int = 5) -> DataFrame:
    """Return the `top_n` buildings with the largest finite loss in each district and week.

    Spark applies the rank limit within each task before the shuffle, so a large district does not cause skew.
    """
    weekly_totals = aggregate_totals(
        core, ("district_id", "building_code"), week=week_start(utc_date("ts"))
    )
    rank_window = Window.partitionBy("district_id", "week").orderBy(
        F.round("loss", 6).desc(), "building_code"
    )
    return (
        weekly_totals.filter(F.col("building_code").isNotNull() & is_finite("loss"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("district_id", "week", "position", "building_code", "supply", "loss")
    )


def reporting_coverage(core: Core) -> DataFrame:
    """Estimate distinct counts of reporting meters and buildings per district: daily, weekly and overall.

    Measurements are scanned once to build daily HyperLogLog sketches, which are merged for the longer periods.
    """
    sketch_keys = {
        "meters_reporting": "meter_id",
        "buildings_reporting": "building_code",
    }
    # Hash the keys first, because sketches ignore empty strings.
    daily_sketches = (
        aggregate_totals(
            core, ("district_id", *sketch_keys.values()), day=utc_date("ts")
        )
        .filter(F.col("building_code").isNotNull())
        .groupBy("district_id", "day")
        .agg(
            *sum_columns("readings"),
            *(
                F.hll_sketch_agg(F.xxhash64(key), SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    )
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("district_id", "period", "period_start")
        .agg(
            *sum_columns("readings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )


def loading_delays(core: Core) -> DataFrame:
    """Count readings per building and ingestion lag in days, with the cumulative share loaded by each lag."""
    lag = F.col("lag_days")
    counts = aggregate_totals(
        core, lag_days=F.datediff(utc_date("inserted_at"), utc_date("ts"))
    )
    known_lag_count = F.sum(F.when(lag.isNotNull(), F.col("readings")))
    cumulative_window = Window.partitionBy("building_code").orderBy(
        lag.asc_nulls_first()
    )
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = known_lag_count.over(cumulative_window) / known_lag_count.over(
        total_window
    )
    return counts.select(
        "building_code", lag, "readings", cumulative_share.alias("share_loaded")
    )
