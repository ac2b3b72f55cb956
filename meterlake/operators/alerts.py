"""Alert rules that flag water imbalances and abnormal temperature drops for dispatchers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.numbers import TOLERANCE, is_finite
from meterlake.functions.vocabulary import PLAUSIBLE_TEMPERATURE, TEMPERATURES
from meterlake.operators.balances import VOLUMES, aggregate_by_meter

# Allowed difference between hot water usage and cold water intake, as a fraction of intake.
IMBALANCE_TOLERANCE = 0.1
# Expected range of the temperature drop between supply and return, in degrees.
DELTA_T_BAND = (17.0, 23.0)


def is_fully_metered() -> Column:
    """Check that a totals row has readings for all three volumes and finite loss and consumption."""
    min_readings = F.least(*(f"{volume}_readings" for volume in VOLUMES))
    return (min_readings > 0) & is_finite("loss") & is_finite("consumption")


def imbalance_alerts(
    hourly_totals: DataFrame, threshold: float = IMBALANCE_TOLERANCE
) -> DataFrame:
    """Return fully metered building-hours where loss differs from consumption beyond the relative `threshold`."""
    loss = F.col("loss")
    consumption = F.col("consumption")
    difference = F.abs(loss - consumption)
    intake = F.abs(consumption)
    return hourly_totals.filter(
        F.col("building_code").isNotNull()
        & is_fully_metered()
        & (difference - threshold * intake > TOLERANCE)
    ).select(
        "building_code",
        "hour",
        loss,
        consumption,
        F.when(intake >= TOLERANCE, difference / intake).alias("mismatch"),
        F.when(loss > consumption, "loss_higher")
        .otherwise("consumption_higher")
        .alias("direction"),
    )


def imbalance_episodes(alerts: DataFrame) -> DataFrame:
    """Merge consecutive hourly alerts with the same building and direction into one row per episode.

    Uses gaps and islands: the hour number minus the row number is constant within an episode and identifies it.
    """
    row_number = F.row_number().over(
        Window.partitionBy("building_code", "direction").orderBy("hour")
    )
    return (
        alerts.withColumn(
            "run", clock.periods_since_epoch("hour", clock.HOUR) - row_number
        )
        .groupBy("building_code", "direction", "run")
        .agg(
            F.min("hour").alias("start_hour"),
            F.timestamp_micros(F.unix_micros(F.max("hour")) + clock.HOUR).alias(
                "end_hour"
            ),
            F.count("*").alias("hours"),
            F.sum(F.col("loss") - F.col("consumption")).alias("excess_volume"),
            F.max("mismatch").alias("peak_mismatch"),
        )
        .select(
            "building_code",
            "start_hour",
            "end_hour",
            "direction",
            "hours",
            "excess_volume",
            "peak_mismatch",
        )
    )


def temperature_drops(
    itps: DataFrame,
    meters: DataFrame,
    measurements: DataFrame,
    band: tuple[float, float] = DELTA_T_BAND,
) -> DataFrame:
    """Average plausible supply and return temperatures per ITP and hour, and classify the drop against `band`."""
    sensors = meters.filter(F.col("metric").isin(*TEMPERATURES)).select(
        "meter_id", "itp_id", "metric"
    )
    valid_measurements = measurements.filter(
        F.col("value").between(*PLAUSIBLE_TEMPERATURE)
    )

    def average_metric(metric: str) -> Column:
        total, count = (
            F.sum(F.when(F.col("metric") == metric, F.col(name)))
            for name in ("value", "readings")
        )
        return (total / count).alias(metric.lower())

    hourly_means = (
        aggregate_by_meter(valid_measurements, sensors, hour=clock.hour_start("ts"))
        .filter(F.col("itp_id").isNotNull())
        .groupBy("itp_id", "hour")
        .agg(*map(average_metric, TEMPERATURES))
    )
    low, high = band
    delta_t = F.col("t1") - F.col("t2")
    status = (
        F.when(low - delta_t > TOLERANCE, "low")
        .when(delta_t - high > TOLERANCE, "high")
        .otherwise("ok")
    )
    return (
        hourly_means.filter(delta_t.isNotNull())
        .join(itps.select("itp_id", F.col("external_code").alias("itp_code")), "itp_id")
        .select(
            "itp_code",
            "hour",
            "t1",
            "t2",
            delta_t.alias("delta_t"),
            status.alias("status"),
        )
    )
