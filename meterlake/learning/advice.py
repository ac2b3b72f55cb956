"""Ranked recommendations for dispatchers, based on recent findings and day-ahead incident risk."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date, within_days
from meterlake.functions.vocabulary import look_up
from meterlake.learning.incidents import forecast_risk
from meterlake.learning.signals import daily_signals
from meterlake.learning.store import ModelStore
from meterlake.operators import alerts
from meterlake.operators.balances import (
    hourly_totals,
    meter_lineage,
    sum_columns,
    aggregate_totals,
)
from meterlake.plans.ordering import with_position
from meterlake.plans.scratch import materialize
from meterlake.sources.datasets import Core

LOOKBACK = timedelta(days=7)
# Minimum fraction of a day's evaluated hours that a finding must cover; isolated hours are usually meter noise.
PERSISTENT_SHARE = 0.5
# Buildings at or above this risk are listed even without a finding.
RISK_THRESHOLD = 0.25
# A day counts as reported once its building count reaches this fraction of the highest daily count.
MIN_BUILDING_COVERAGE = 1 / 3

ACTIONS = {
    "possible_leak": "Inspect the hot water circuit for a leak.",
    "unaccounted_intake": "Check the supply and return meters, and look for a cold water leak.",
    "meter_fault": "Have the water meters checked before trusting this building's balance.",
    "low_delta_t": "Check the circulation pump setting and look for an open bypass.",
    "high_delta_t": "Check for weak circulation, clogged filters and damaged insulation.",
    "elevated_risk": "Watch this building's readings today.",
}

log = logging.getLogger(__name__)


def last_reported_day(core: Core) -> tuple[date | None, int]:
    """Return the latest day that meets `MIN_BUILDING_COVERAGE` and the number of readings dated after it.

    The coverage threshold prevents a few mistyped dates from being treated as the latest day.
    """
    building_days = aggregate_totals(core, day=utc_date("ts")).filter(
        F.col("building_code").isNotNull()
    )
    daily_counts = (
        building_days.groupBy("day")
        .agg(F.count("*").alias("buildings"), *sum_columns("readings"))
        .collect()
    )
    min_buildings = MIN_BUILDING_COVERAGE * max(
        (row.buildings for row in daily_counts), default=0
    )
    last_day = max(
        (row.day for row in daily_counts if row.buildings >= min_buildings),
        default=None,
    )
    return last_day, sum(row.readings for row in daily_counts if row.day > last_day)


def recommend(
    store: ModelStore, core: Core, labels: DataFrame, day: date | None = None
) -> DataFrame:
    """Return recommendations as of the start of `day` (default: the day after `last_reported_day`), ranked by district.

    The result has one row per building and issue. `priority` is the building's incident risk on `day` plus the
    fraction of each recent day that the finding covered, summed with exponential decay (one-day half-life).
    """
    if day is None:
        last_day, later_reading_count = last_reported_day(core)
        day = last_day + timedelta(days=1) if last_day else date.today()
        if later_reading_count:
            log.warning(
                "%d readings are dated after %s, the last broadly reported day",
                later_reading_count,
                last_day,
            )
    signals = daily_signals(core, day).filter(F.col("day") < day)
    recent_signals = signals.filter(F.col("day") >= day - LOOKBACK)
    forecast_days = recent_signals.select("building_code", F.lit(day).alias("day"))
    risks = forecast_risk(store, signals, labels, [day], forecast_days).select(
        "building_code", F.col("probability").alias("risk")
    )

    recent_measurements = core.measurements.filter(
        within_days("ts", day - LOOKBACK, day - timedelta(days=1))
    )
    recent_core = core._replace(measurements=recent_measurements)
    meter_faults = _meter_findings(recent_signals)
    # A stuck meter invalidates the balance, so exclude imbalance findings on days with a meter fault.
    imbalances = _imbalance_findings(recent_core).join(
        meter_faults, ["building_code", "day"], "left_anti"
    )
    issues = (
        imbalances.unionByName(meter_faults)
        .unionByName(_temperature_findings(recent_core))
        .filter(F.col("share") >= PERSISTENT_SHARE)
        .groupBy("building_code", "issue")
        .agg(
            F.sum(F.col("share") * F.pow(0.5, F.datediff(F.lit(day), "day") - 1)).alias(
                "weight"
            ),
            F.count_distinct("day").alias("days_seen"),
            F.max("day").alias("last_seen"),
            F.max(F.struct("day", "share", "evidence"))["evidence"].alias("evidence"),
        )
    )
    candidates = risks.join(issues, "building_code", "left").filter(
        F.col("issue").isNotNull() | (F.col("risk") >= RISK_THRESHOLD)
    )
    districts = core.buildings.select(
        F.col("external_code").alias("building_code"), "district_id"
    )
    recommendations = (
        candidates.join(districts, "building_code")
        .fillna({"issue": "elevated_risk", "weight": 0.0, "days_seen": 0})
        .withColumns(
            {
                "day": F.lit(day),
                "priority": F.col("weight") + F.col("risk"),
                "advice": _format_advice(),
            }
        )
    )
    ranked = with_position(
        materialize(recommendations),
        "district_id",
        [F.desc("priority"), "building_code", "issue"],
    )
    detail_cols = ("priority", "risk", "days_seen", "last_seen", "advice")
    return ranked.select(
        "day", "district_id", "position", "building_code", "issue", *detail_cols
    )


def _format_advice() -> Column:
    template = f"On %s %s; seen on %d of the last {LOOKBACK.days} days."
    finding_text = F.format_string(
        template, F.col("last_seen").cast("string"), "evidence", "days_seen"
    )
    return F.concat_ws(
        " ",
        look_up(F.col("issue"), ACTIONS),
        F.when(F.col("days_seen") > 0, finding_text),
        F.format_string("Risk of an incident today: %.0f%%.", 100 * F.col("risk")),
    )


def _build_findings(
    df: DataFrame, issue: Column, share: Column, evidence: Column
) -> DataFrame:
    return df.select(
        "building_code",
        "day",
        issue.alias("issue"),
        share.alias("share"),
        evidence.alias("evidence"),
    )


def _meter_findings(signals: DataFrame) -> DataFrame:
    fault_share = F.col("faulty_share")
    evidence = F.lit("a water meter stood still or read zero")
    return _build_findings(
        signals.filter(fault_share >= PERSISTENT_SHARE),
        F.lit("meter_fault"),
        fault_share,
        evidence,
    )


def _imbalance_findings(core: Core) -> DataFrame:
    totals = hourly_totals(core)
    day = utc_date("hour").alias("day")
    metered_hour_counts = (
        totals.filter(alerts.is_fully_metered()).groupBy("building_code", day).count()
    )
    daily_alerts = (
        alerts.imbalance_alerts(totals)
        .groupBy(
            "building_code", day, (F.col("direction") == "loss_higher").alias("leaking")
        )
        .agg(
            F.count("*").alias("alerts"),
            F.abs(F.sum(F.col("loss") - F.col("consumption"))).alias("volume"),
        )
    )
    is_leaking = F.col("leaking")
    evidence = F.format_string(
        "hot water use was %.1f m3 %s cold water intake",
        "volume",
        F.when(is_leaking, "above").otherwise("below"),
    )
    issue = F.when(is_leaking, "possible_leak").otherwise("unaccounted_intake")
    return _build_findings(
        daily_alerts.join(metered_hour_counts, ["building_code", "day"]),
        issue,
        F.col("alerts") / F.col("count"),
        evidence,
    )


def _temperature_findings(core: Core) -> DataFrame:
    low, high = alerts.DELTA_T_BAND
    out_of_range_delta = F.when(F.col("status") != "ok", F.col("delta_t"))
    daily_stats = (
        alerts.temperature_drops(core.itps, core.meters, core.measurements)
        .groupBy("itp_code", utc_date("hour").alias("day"))
        .agg(
            (F.count(out_of_range_delta) / F.count("*")).alias("breached"),
            F.median(out_of_range_delta).alias("drop"),
        )
        .join(
            meter_lineage(*core.hierarchy)
            .select("itp_code", "building_code")
            .distinct(),
            "itp_code",
        )
    )
    issue = F.when(F.col("drop") < (low + high) / 2, "low_delta_t").otherwise(
        "high_delta_t"
    )
    evidence = F.format_string(
        f"water cooled by %.1f degrees at %s instead of {low:g} to {high:g}",
        "drop",
        "itp_code",
    )
    return _build_findings(daily_stats, issue, F.col("breached"), evidence)
