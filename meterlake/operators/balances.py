"""Denormalized view of the core model and per-building water balances.

SUPPLY is hot water supplied, RETURN is hot water returned and CONSUMPTION is cold water intake. Loss is supply
minus return. Each reading is attributed to its meter's metric and building.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.numbers import is_finite
from meterlake.plans.joins import join_lookup
from meterlake.plans.sizing import fits_broadcast
from meterlake.sources.datasets import Core

VOLUMES = ("supply", "return", "consumption")
FIGURES = (*VOLUMES, "loss")
COUNTS = ("readings", *(f"{volume}_readings" for volume in VOLUMES))


def meter_lineage(
    buildings: DataFrame, itps: DataFrame, meters: DataFrame
) -> DataFrame:
    """Return each meter with its ITP, building and district; a missing parent and all levels above it are null."""
    code = F.col("external_code")
    return (
        meters.select("meter_id", "itp_id", code.alias("meter_code"), "metric", "unit")
        .join(
            itps.select("itp_id", "building_id", code.alias("itp_code")),
            "itp_id",
            "left",
        )
        .join(
            buildings.select("building_id", code.alias("building_code"), "district_id"),
            "building_id",
            "left",
        )
        .drop("itp_id", "building_id")
    )


def with_lineage(df: DataFrame, core: Core) -> DataFrame:
    """Add lineage columns with a single join on `meter_id`, regardless of hierarchy depth."""
    return join_lookup(df, meter_lineage(*core.hierarchy), "meter_id", "left")


def flat_view(core: Core) -> DataFrame:
    """Return every measurement with its meter, ITP and building."""
    return with_lineage(core.measurements, core).select(
        "measurement_id",
        "building_code",
        "itp_code",
        "meter_code",
        F.coalesce("metric", "unit", F.lit("")).alias("metric"),
        F.col("ts").alias("timestamp"),
        "value",
        "unit",
        "inserted_at",
    )


def aggregate_by_meter(
    measurements: DataFrame, meters: DataFrame, **periods: Column
) -> DataFrame:
    """Return `value` and `readings` with `periods` and the columns of `meters`, ready for further aggregation.

    Pre-aggregating by meter and period avoids join skew, since each meter contributes only one row per
    period. For the `hour` period, in which most meters report just once, this is not worth a shuffle,
    so the join handles skewed meters instead.
    """
    amounts = measurements.withColumns({**periods, "readings": F.lit(1).cast("long")})
    if "hour" in periods:
        return join_lookup(amounts, meters, "meter_id", "left")
    amounts = amounts.groupBy("meter_id", *periods).agg(
        *sum_columns("value", "readings")
    )
    return amounts.join(
        F.broadcast(meters) if fits_broadcast(meters) else meters, "meter_id", "left"
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def with_loss(df: DataFrame) -> DataFrame:
    """Add `loss`: hot water supply minus return."""
    return df.withColumn("loss", F.col("supply") - F.col("return"))


def aggregate_totals(
    core: Core, by: Sequence[str] = ("building_code",), **periods: Column
) -> DataFrame:
    """Compute `FIGURES` and `COUNTS` for each group of lineage columns and periods that has measurements.

    Metrics are not filtered first, so a group with only temperature readings yields a row with zero volumes.
    """
    aggregates = sum_columns("readings")
    for volume in VOLUMES:
        matches_metric = F.col("metric") == volume.upper()
        for source_col, output_col in (
            ("value", volume),
            ("readings", f"{volume}_readings"),
        ):
            aggregates.append(
                F.sum(F.when(matches_metric, F.col(source_col)).otherwise(0)).alias(
                    output_col
                )
            )
    amounts = aggregate_by_meter(
        core.measurements, meter_lineage(*core.hierarchy), **periods
    )
    return with_loss(amounts.groupBy(*by, *periods).agg(*aggregates))


def hourly_totals(core: Core) -> DataFrame:
    """Return `aggregate_totals` per building and UTC `hour`, with the building's district."""
    return aggregate_totals(
        core, ("building_code", "district_id"), hour=clock.hour_start("ts")
    )


def filter_metered_consumption(totals: DataFrame) -> DataFrame:
    """Keep totals of known buildings whose consumption is finite and measured rather than defaulted to zero."""
    is_metered = (F.col("consumption_readings") > 0) & is_finite("consumption")
    return totals.filter(F.col("building_code").isNotNull() & is_metered)


def hourly_balance(core: Core) -> DataFrame:
    """Compute the balance per building and UTC hour. Readings without a building form one null group."""
    return aggregate_totals(core, hour=clock.hour_start("ts")).select(
        "building_code", "hour", *FIGURES
    )


def daily_balance(core: Core, zone: str | None = None) -> DataFrame:
    """Compute the balance per building and day. Days start at midnight in time zone `zone` (UTC by default)."""
    day = (
        F.to_utc_timestamp(clock.day_start(clock.to_local_time("ts", zone)), zone)
        if zone
        else clock.day_start("ts")
    )
    return aggregate_totals(core, day=day).select("building_code", "day", *FIGURES)


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Roll up an hourly balance to daily, avoiding a second scan of the measurements."""
    return with_loss(
        hourly.groupBy("building_code", clock.day_start("hour").alias("day")).agg(
            *sum_columns(*VOLUMES)
        )
    )


def day_night_balance(
    core: Core, zone: str = clock.LOCAL_ZONE, daytime: tuple[int, int] = clock.DAYTIME
) -> DataFrame:
    """Compute the balance per building and local date in time zone `zone`, split into day and night."""
    local_ts = clock.to_local_time("ts", zone)
    totals = aggregate_totals(
        core,
        local_date=clock.utc_date(local_ts),
        day_night=clock.day_or_night(local_ts, daytime),
    )
    return totals.select("building_code", "local_date", "day_night", *FIGURES)


def with_new_readings(
    balance: DataFrame, increment: Core, **period: Column
) -> DataFrame:
    """Add `new_readings`: the number of measurements in `increment` for each balance row."""
    (period_col,) = period
    new_counts = aggregate_totals(increment, **period).select(
        F.col("building_code").alias("gained_by"),
        F.col(period_col).alias("gained_in"),
        "readings",
    )
    join_condition = F.col("building_code").eqNullSafe(F.col("gained_by")) & (
        F.col(period_col) == F.col("gained_in")
    )
    return balance.join(new_counts, join_condition, "left").select(
        *balance.columns, F.zeroifnull("readings").alias("new_readings")
    )


def meter_summary(core: Core) -> DataFrame:
    """Return each meter with its lineage and the count, time range and sum of its measurements."""
    meter_stats = core.measurements.groupBy("meter_id").agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("value").alias("value_sum"),
    )
    meters = meter_lineage(*core.hierarchy).select(
        "meter_id", "meter_code", "itp_code", "building_code", "metric", "unit"
    )
    return (
        meters.join(meter_stats, "meter_id", "left")
        .drop("meter_id")
        .fillna({"readings": 0})
    )
