"""Validation of staged readings before they are loaded into the core model, per load or per row."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import non_empty
from meterlake.functions.vocabulary import is_plausible
from meterlake.plans.joins import join_summary

# A reading cannot be stored without these. Codes and the metric have defaults.
REQUIRED_COLUMNS = ("ts", "value", "unit")


def has_missing_required() -> Column:
    """Return a condition that is true when any required column is null."""
    return reduce(or_, (F.col(name).isNull() for name in REQUIRED_COLUMNS))


def null_conditions() -> dict[str, Column]:
    """Return a null check for each required column, keyed by defect name."""
    return {f"null_{name}": F.col(name).isNull() for name in REQUIRED_COLUMNS}


def list_defects(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if there are none."""
    return non_empty(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        )
    )


def rejection_reason() -> Column:
    """Return a load's defects based on its `null_conditions` counts, or null for a valid load."""
    return list_defects({name: F.col(name) > 0 for name in null_conditions()})


def validate_loads(readings: DataFrame) -> DataFrame:
    """Return null counts and an `accepted` flag per load. One invalid row rejects the whole file."""
    is_invalid = has_missing_required()
    return readings.groupBy("load_id").agg(
        (~F.bool_or(is_invalid)).alias("accepted"),
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in null_conditions().items()
        ),
        F.min(F.when(is_invalid, F.col("row_num"))).alias("first_bad_row"),
    )


def filter_accepted_loads(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Keep rows from loads with no invalid readings. Parquet null count statistics make this check cheap."""
    rejected_loads = (
        readings.filter(has_missing_required()).select("load_id").distinct()
    )
    return join_summary(df, rejected_loads, "load_id", "left_anti")


def with_load_quality(readings: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Add `quality` and `reason` to each row based on its load's validation result."""
    reason = F.format_string(
        "load rejected: %s from row %d", rejection_reason(), "first_bad_row"
    )
    reasons = validation_results.filter(~F.col("accepted")).select(
        "load_id", reason.alias("reason")
    )
    return _with_quality(join_summary(readings, reasons, "load_id", "left"))


def with_row_quality(readings: DataFrame) -> DataFrame:
    """Add `quality` and `reason` to each row based on row-level null and plausibility checks."""
    is_implausible = F.col("value").isNotNull() & ~is_plausible(
        F.col("metric"), F.col("value")
    )
    reason = list_defects({**null_conditions(), "implausible": is_implausible})
    return _with_quality(readings.withColumn("reason", reason))


def _with_quality(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "quality", F.when(F.col("reason").isNull(), "ok").otherwise("bad")
    )
