"""Upsert corrected loads into the stored measurements and detect changes between load versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.loading import (
    apply_defaults,
    as_measurements,
    deduplicate_by_arrival,
)
from meterlake.plans.joins import join_summary

_MEASUREMENT_KEY = ["meter_id", "ts"]
_READING_KEY = ["load_id", "meter_code", "ts"]


def find_corrections(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the inserts and updates needed to upsert the latest-arriving value per meter and timestamp."""
    latest = deduplicate_by_arrival(
        incoming, _MEASUREMENT_KEY, "meter_code", "value", latest=True
    )
    existing_values = existing.select(
        *_MEASUREMENT_KEY, F.col("value").alias("old_value")
    ).hint("merge")
    old_value = F.col("old_value")
    return (
        latest.withColumnRenamed("value", "new_value")
        .join(existing_values, _MEASUREMENT_KEY, "left")
        .filter(~old_value.eqNullSafe(F.col("new_value")))
        .withColumn("action", F.when(old_value.isNull(), "insert").otherwise("update"))
    )


def merge_corrections(corrections: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the existing measurements with corrections upserted. Updated rows keep their id and insertion time."""
    changes = corrections.withColumnRenamed("new_value", "value")
    update_cols = ("value", "load_id", "row_num")
    is_update = F.col("action") == "update"
    updates = changes.filter(is_update).select(
        *_MEASUREMENT_KEY, F.struct(*update_cols).alias("update")
    )
    updated = join_summary(existing, updates, _MEASUREMENT_KEY, "left").withColumns(
        {name: F.coalesce(f"update.{name}", name) for name in update_cols}
    )
    return updated.drop("update").unionByName(
        as_measurements(changes.filter(~is_update)).select(*existing.columns)
    )


def compare_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of the same loads, returning each reading with both values and its `change`, if any.

    Within a version, duplicates of a meter and timestamp resolve to the lowest row number.
    """

    def tag_version(df: DataFrame, is_later: bool) -> DataFrame:
        return apply_defaults(df).select(
            *_READING_KEY, "row_num", "value", F.lit(is_later).alias("later")
        )

    combined = (
        tag_version(old_df, False)
        .unionByName(tag_version(new_df, True))
        .filter(F.col("ts").isNotNull())
    )
    old_row_num, new_row_num = (
        F.when(F.col("later") == side, F.col("row_num")) for side in (False, True)
    )
    old_value = F.min_by("value", old_row_num)
    new_value = F.min_by("value", new_row_num)
    change_type = (
        F.when(F.count(old_row_num) == 0, "added")
        .when(F.count(new_row_num) == 0, "withdrawn")
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    return combined.groupBy(_READING_KEY).agg(
        change_type.alias("change"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )


def with_soft_deletes(diff_df: DataFrame) -> DataFrame:
    """Return current readings from a version diff; withdrawn ones keep their last value and have `is_deleted` set."""
    is_withdrawn = F.col("change").eqNullSafe("withdrawn")
    value = F.when(is_withdrawn, F.col("old_value")).otherwise(F.col("new_value"))
    return diff_df.select(
        *_READING_KEY, value.alias("value"), is_withdrawn.alias("is_deleted")
    )
