"""Sheet profiling: row counts and detected date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.timestamps import parse_timestamp
from meterlake.operators.parsing import DEFAULT_PROFILE, SourceProfile


def first_date_cell(profile: SourceProfile = DEFAULT_PROFILE) -> Column:
    """Return the `position` and `ts` of a row's leftmost timestamp in a date-like column, or null if there is none."""

    def parse_cell(position: Column) -> Column:
        ts = parse_timestamp(
            F.try_element_at("cells", position), profile.zone, profile.day_first
        )
        return F.struct(position.alias("position"), ts.alias("ts"))

    return F.get(
        F.filter(
            F.transform("layout.date_like", parse_cell),
            lambda cell: cell["ts"].isNotNull(),
        ),
        0,
    )


def parsed_date_cell(profile: SourceProfile = DEFAULT_PROFILE) -> Column:
    """Return `first_date_cell` for parsed rows, reusing `ts` in the common case that it came from the same cell."""
    position = F.get("layout.date_like", 0)
    is_parsed = F.isnotnull("ts") & (
        F.try_element_at("cells", position) == F.col("ts_text")
    )
    return F.when(is_parsed, F.struct(position.alias("position"), "ts")).otherwise(
        first_date_cell(profile)
    )


def profile_sheets(
    rows: DataFrame, sheet: Sequence[str], **count_conditions: Column
) -> DataFrame:
    """Return each sheet's `row_count`, leftmost `date_column` and that column's date range.

    `rows` must include `date_cell` from `first_date_cell`. One cell per row is enough, because a timestamp
    in the sheet's leftmost date column is also the leftmost in its row. Each entry in `count_conditions`
    adds a column with the number of matching rows.
    """
    count_conditions = {"row_count": F.col("row_num").isNotNull(), **count_conditions}
    column_stats = rows.groupBy(
        *sheet, F.col("date_cell.position").alias("position")
    ).agg(
        F.min("date_cell.ts").alias("earliest"),
        F.max("date_cell.ts").alias("latest"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return column_stats.groupBy(*sheet).agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("position").alias("date_column"),
        F.min_by("earliest", "position").alias("detected_from"),
        F.min_by("latest", "position").alias("detected_to"),
    )
