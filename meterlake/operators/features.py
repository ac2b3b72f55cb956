"""Calendar attributes and feature views for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.operators.balances import FIGURES
from meterlake.plans.joins import join_summary
from meterlake.plans.sizing import share_out

LAG_HOURS = (1, 24, 168)


def reading_times(readings: DataFrame) -> DataFrame:
    """Return the UTC hour, weekday (Monday is 0) and weekend flag of each staged row."""
    day = clock.utc_date("ts")
    return readings.select(
        "load_id",
        "row_num",
        clock.hour_start("ts").alias("ts_hour"),
        F.weekday(day).alias("dow"),
        clock.is_weekend(day).alias("is_weekend"),
    )


def calendar_attributes(daytime: tuple[int, int] = clock.DAYTIME) -> dict[str, Column]:
    """Return the calendar columns derived from `ts`, in UTC."""
    day = clock.utc_date("ts")
    return {
        "day_night": clock.day_or_night("ts", daytime),
        "month": F.month(day),
        "season": clock.season(day),
        "is_weekend": clock.is_weekend(day),
    }


def hourly_calendar(
    df: DataFrame, time_col: str, daytime: tuple[int, int] = clock.DAYTIME
) -> DataFrame:
    """Build an hourly calendar covering all UTC days from the earliest to the latest timestamp in `time_col`."""
    start_date, end_date = (
        clock.utc_date(agg_func(time_col)) for agg_func in (F.min, F.max)
    )
    days = df.agg(F.sequence(start_date, end_date).alias("days")).select(
        F.explode("days").alias("day")
    )
    return _expand_days_to_hours(days, daytime)


def hourly_calendar_for_days(
    df: DataFrame, time_col: str, daytime: tuple[int, int] = clock.DAYTIME
) -> DataFrame:
    """Build an hourly calendar for only the days in `time_col`, so a mistyped year adds one day, not a huge range."""
    return _expand_days_to_hours(
        df.select(clock.utc_date(time_col).alias("day")).distinct(), daytime
    )


def _expand_days_to_hours(days: DataFrame, daytime: tuple[int, int]) -> DataFrame:
    start = F.unix_micros(clock.midnight("day"))
    hours = share_out(days, "day").select(
        F.explode(F.sequence(start, start + 23 * clock.HOUR, F.lit(clock.HOUR)))
    )
    return hours.select(F.timestamp_micros("col").alias("ts")).withColumns(
        calendar_attributes(daytime)
    )


def building_features(
    balance: DataFrame, period_col: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Return the balance with `period_col` renamed to `ts` and calendar attributes added.

    Attributes are computed inline unless a stored `calendar` is given; timestamps missing from it get nulls.
    """
    df = balance.select(F.col(period_col).alias("ts"), "building_code", *FIGURES)
    return (
        df.withColumns(calendar_attributes())
        if calendar is None
        else join_summary(df, calendar, "ts", "left")
    )


def with_district(balance: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add `building_id` and `district_id`, dropping balance rows with no matching building."""
    districts = buildings.select(
        F.col("external_code").alias("building_code"), "building_id", "district_id"
    )
    return balance.join(districts, "building_code")


def district_features(hourly: DataFrame) -> DataFrame:
    """Compute totals, the number of reporting buildings and their mean loss per hour and district.

    `hourly` has one row per building and hour, so no distinct count is needed.
    """
    return (
        hourly.filter(F.col("building_code").isNotNull())
        .groupBy(F.col("hour").alias("ts"), "district_id")
        .agg(
            F.count("*").alias("buildings_reporting"),
            *(
                F.sum(volume).alias(f"sum_{volume}")
                for volume in ("consumption", "supply", "return")
            ),
            F.avg("loss").alias("avg_loss"),
        )
    )


def sort_district_features(features: DataFrame) -> DataFrame:
    """Sort district features by hour, then district, with null districts last."""
    return features.orderBy("ts", F.asc_nulls_last("district_id"))


def lag_features(hourly: DataFrame) -> DataFrame:
    """Return each building's hourly consumption with lagged values and trailing means.

    Window frames are time ranges, so a missing hour is never replaced by an older one. Each building has at
    most one row per hour, which bounds the window size regardless of the number of readings.
    """
    building_window = Window.partitionBy("building_code").orderBy("hour_number")
    trailing_24h = building_window.rangeBetween(-24, -1)
    lags = (
        F.max("consumption")
        .over(building_window.rangeBetween(-hours, -hours))
        .alias(f"consumption_lag_{hours}h")
        for hours in LAG_HOURS
    )
    return (
        hourly.filter(F.col("building_code").isNotNull())
        .withColumn("hour_number", clock.periods_since_epoch("hour", clock.HOUR))
        .select(
            "building_code",
            F.col("hour").alias("ts"),
            "consumption",
            *lags,
            F.count("*").over(trailing_24h).alias("hours_24h"),
            F.avg("consumption").over(trailing_24h).alias("consumption_mean_24h"),
            F.avg("loss").over(trailing_24h).alias("loss_mean_24h"),
        )
    )
