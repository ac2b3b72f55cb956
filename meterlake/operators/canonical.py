"""Normalize readings to the canonical vocabulary and compare it with the balance vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import vocabulary
from meterlake.functions.clock import utc_date
from meterlake.functions.numbers import is_finite
from meterlake.functions.text import strip
from meterlake.functions.vocabulary import (
    balance_metric,
    canonical_metric,
    canonical_unit,
    look_up,
)
from meterlake.operators.parsing import convert_texts

LITRES_PER_SECOND = "л/с"
LPS_TO_CUBIC_METRES_PER_HOUR = 3.6


def with_canonical_labels(raw_df: DataFrame) -> DataFrame:
    """Add `metric`, `unit` and `known`. Known metrics get their canonical unit label; values are not converted."""
    canonical = F.col("canonical")
    labels = {
        "metric": F.coalesce(canonical, strip("metric_text"), F.lit("")),
        "unit": F.coalesce(
            look_up(canonical, vocabulary.CANONICAL_UNITS), canonical_unit("unit_text")
        ),
        "known": canonical.isNotNull(),
    }
    return (
        raw_df.withColumn("canonical", canonical_metric("metric_text"))
        .withColumns(labels)
        .drop("canonical")
    )


def daily_totals(raw_df: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the first, and aggregate by building, UTC day and known metric.

    Flows in litres per second are converted to cubic metres per hour. Missing or implausible values are only counted.
    """
    metric, value = F.col("metric"), F.col("value")
    is_lps_flow = metric.isin(*vocabulary.FLOWS) & (
        canonical_unit("unit_text") == LITRES_PER_SECOND
    )
    readings = (
        convert_texts(raw_df.filter(canonical_metric("metric_text").isNotNull()))
        .withColumn("metric", canonical_metric("metric_text"))
        .filter(F.col("ts").isNotNull())
        .withColumn(
            "value",
            F.when(is_lps_flow, value * LPS_TO_CUBIC_METRES_PER_HOUR).otherwise(value),
        )
        .groupBy("building_code", "meter_code", "metric", "ts")
        .agg(F.min_by(value, F.struct("file_path", "row_num")).alias("value"))
    )
    valid_value = F.when(
        is_finite(value) & vocabulary.is_plausible(metric, value), value
    )
    unit = look_up(metric, vocabulary.CANONICAL_UNITS)
    return readings.groupBy("building_code", utc_date("ts").alias("day"), "metric").agg(
        unit.alias("unit"),
        F.count(valid_value).alias("readings"),
        (F.count("*") - F.count(valid_value)).alias("set_aside"),
        F.sum(valid_value).alias("value_sum"),
        F.avg(valid_value).alias("value_mean"),
    )


def compare_vocabularies(raw_df: DataFrame) -> DataFrame:
    """Return each metric label's mapping in both vocabularies and whether the two agree."""
    labels = (
        raw_df.groupBy(strip("metric_text").alias("label"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_path").alias("files"),
        )
        .filter(F.col("label") != "")
        .withColumns(
            {
                "parsed_metric": balance_metric("label"),
                "canonical_metric": canonical_metric("label"),
            }
        )
    )
    canonical = F.col("canonical_metric")
    verdict = (
        F.when(canonical.isNull(), "unknown")
        .when(
            look_up(F.col("parsed_metric"), vocabulary.EQUIVALENT_METRICS) == canonical,
            "agree",
        )
        .otherwise("conflict")
    )
    return labels.select(
        "label",
        "parsed_metric",
        canonical,
        verdict.alias("verdict"),
        "row_count",
        "files",
    )
