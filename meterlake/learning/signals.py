"""Daily anomaly signals per building, normalized to be independent of building size."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.numbers import bounded_ratio, clamp, finite_or_null
from meterlake.functions.vocabulary import PLAUSIBLE_TEMPERATURE
from meterlake.learning.baselines import with_trailing_median
from meterlake.operators.alerts import IMBALANCE_TOLERANCE, DELTA_T_BAND
from meterlake.operators.balances import VOLUMES, sum_columns, with_lineage, with_loss
from meterlake.plans.scratch import materialize
from meterlake.sources.datasets import Core

# Signal name -> (hourly finding, sign). Each signal is the finding's signed daily mean, scaled to [0, 1].
_SIGNAL_SPECS = {
    "excess": ("excess_share", 1),
    "shortfall": ("excess_share", -1),
    "excess_hours": ("leaking", 1),
    "stuck_hours": ("stuck", 1),
    "zero_hours": ("zero", 1),
    "off_band_hours": ("breaching", 1),
    "off_band": ("bands_off", 1),
    "loss_rise": ("loss_change", 1),
    "loss_fall": ("loss_change", -1),
    "consumption_rise": ("consumption_change", 1),
    "consumption_fall": ("consumption_change", -1),
}
# Quantiles that scale to 0 and 1, computed over all buildings' calibration days. Values beyond them are clamped.
_SCALING_QUANTILES = [0.75, 0.99]
# Means lie in [-1, 1]. Rounding keeps their cardinality low, so exact quantiles need little memory.
_DECIMALS = 3
# Findings that are also averaged over the evening only, to show whether an anomaly is still ongoing.
_EVENING_FINDINGS = ("leaking", "stuck", "breaching")
_EVENING_START_HOUR = 20
_BASELINE_DAYS = 9

SIGNALS = tuple(_SIGNAL_SPECS)
EVENING_SIGNALS = tuple(f"evening_{finding}" for finding in _EVENING_FINDINGS)


def daily_signals(core: Core, calibrated_before: date = date.max) -> DataFrame:
    """Compute `readings`, `SIGNALS`, `EVENING_SIGNALS` and `faulty_share` per building and UTC `day`.

    Findings use the alert rules' thresholds and only data up to that day. Scaling is calibrated on readings before
    `calibrated_before`, never on labels, so models can be evaluated from that date onward without leakage.
    A signal is 0 if the building lacks the required meter.
    """
    daily_means = (
        (sign * F.avg(finding)).alias(name)
        for name, (finding, sign) in _SIGNAL_SPECS.items()
    )
    is_evening = F.col("hour_of_day") >= _EVENING_START_HOUR
    evening_means = (
        F.coalesce(F.avg(F.when(is_evening, F.col(finding))), F.avg(finding)).alias(
            name
        )
        for name, finding in zip(EVENING_SIGNALS, _EVENING_FINDINGS)
    )
    faulty_share = F.avg(F.greatest("stuck", "zero")).alias("faulty_share")
    hourly = _with_findings(_aggregate_building_hours(core))
    daily = materialize(
        hourly.groupBy("building_code", "day").agg(
            *sum_columns("readings"), *daily_means, *evening_means, faulty_share
        )
    )
    quantiles = (
        F.percentile(F.round(name, _DECIMALS), _SCALING_QUANTILES) for name in SIGNALS
    )
    signal_bounds = (
        daily.filter(F.col("day") < calibrated_before).agg(*quantiles).first()
    )
    scaled = {
        name: _scale_to_unit_interval(F.col(name), *(bounds or (0.0, 1.0)))
        for name, bounds in zip(SIGNALS, signal_bounds)
    }
    return daily.withColumns(scaled).fillna(0.0, [*SIGNALS, *EVENING_SIGNALS])


def _scale_to_unit_interval(value: Column, lower: float, upper: float) -> Column:
    """Scale `value` linearly from [`lower`, `upper`] to [0, 1], clamping values outside the range."""
    return clamp((value - lower) / max(upper - lower, 10.0**-_DECIMALS), 0.0, 1.0)


def _aggregate_building_hours(core: Core) -> DataFrame:
    """Aggregate volumes, the `stuck` and `zero` water meter flags, and `bands_off` per building and hour.

    `bands_off` is how far the temperature drop lies outside its allowed band, measured in band widths.
    Readings are pre-aggregated to one row per meter and hour to bound the size of later window partitions.
    """
    value = finite_or_null(F.col("value"))
    metric = F.col("metric")
    meter_hours = core.measurements.groupBy(
        "meter_id", clock.hour_start("ts").alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.sum(value).alias("total"),
        F.avg(value).alias("mean"),
    )
    mean = F.col("mean")
    is_repeated = mean == F.lag(mean).over(
        Window.partitionBy("meter_id").orderBy("hour")
    )
    is_volume = metric.isin(*(volume.upper() for volume in VOLUMES))
    t1, t2 = (
        F.avg(F.when((metric == name) & mean.between(*PLAUSIBLE_TEMPERATURE), mean))
        for name in ("T1", "T2")
    )
    low, high = DELTA_T_BAND
    return with_loss(
        with_lineage(meter_hours.withColumn("repeated", is_repeated), core)
        .filter(F.col("building_code").isNotNull())
        .groupBy("building_code", "hour")
        .agg(
            *sum_columns("readings"),
            *(
                F.sum(F.when(metric == volume.upper(), F.col("total"))).alias(volume)
                for volume in VOLUMES
            ),
            F.max(F.when(is_volume, F.col("repeated"))).cast("double").alias("stuck"),
            F.max(F.when(is_volume, mean == 0)).cast("double").alias("zero"),
            clamp(
                F.greatest(low - (t1 - t2), (t1 - t2) - high) / (high - low), 0.0, 1.0
            ).alias("bands_off"),
        )
    )


def _with_findings(hourly: DataFrame) -> DataFrame:
    """Add the relative excess of hot water use over cold water intake, threshold flags and deviations from baseline.

    Ratios are bounded so that a single spike cannot dominate the daily mean.
    """
    hourly = (
        hourly.repartition("building_code")
        .withColumns(
            {"day": clock.utc_date("hour"), "hour_of_day": clock.utc_hour("hour")}
        )
        .withColumn(
            "excess_share",
            bounded_ratio(F.col("loss") - F.col("consumption"), "consumption", 1.0),
        )
        .withColumn(
            "leaking", (F.col("excess_share") > IMBALANCE_TOLERANCE).cast("double")
        )
        .withColumn("breaching", (F.col("bands_off") > 0).cast("double"))
    )
    same_hour_window = Window.partitionBy("building_code", "hour_of_day").orderBy("day")
    for measure in ("loss", "consumption"):
        hourly = with_trailing_median(
            hourly, "usual", measure, same_hour_window, _BASELINE_DAYS
        )
        hourly = hourly.withColumn(
            f"{measure}_change",
            bounded_ratio(F.col(measure) - F.col("usual"), "usual", 1.0),
        )
    return hourly
