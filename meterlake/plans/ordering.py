"""Ordered window operations on groups that may be too large for one task.

A window partitioned only by the group key sends the whole group to one task. These helpers split each group
into ordered slices, apply the window per slice, and combine the results using a summary of slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import DAY, periods_since_epoch
from meterlake.plans.joins import join_summary
from meterlake.plans.scratch import materialize

ROWS_PER_SLICE = 1_000_000


def with_time_slice(
    df: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add `slice`, a daily bucket that increases with `ts`, subdivided where a key exceeds `rows_per_slice`."""
    dated = df.withColumn("slice_day", periods_since_epoch("ts", DAY))
    skewed_days = (
        dated.groupBy(key, "slice_day")
        .count()
        .filter(F.col("count") > rows_per_slice)
        .select(
            key,
            "slice_day",
            F.ceil(DAY / F.ceil(F.col("count") / rows_per_slice)).alias("slice_width"),
        )
    )
    ts_micros = F.unix_micros("ts")
    offset_in_slice = F.pmod(ts_micros, F.lit(DAY)) % F.coalesce(
        "slice_width", F.lit(DAY)
    )
    return join_summary(dated, skewed_days, [key, "slice_day"], "left").select(
        *df.columns, (ts_micros - offset_in_slice).alias("slice")
    )


def with_previous(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row by `ts`, or null for its first row."""
    lag_struct = F.struct(*columns)
    slice_window = Window.partitionBy(key, "slice").orderBy("ts")
    lagged = with_time_slice(df, key, rows_per_slice).select(
        *df.columns,
        F.lag(lag_struct).over(slice_window).alias("previous"),
        F.lead("ts").over(slice_window).isNull().alias("ends_slice"),
    )
    starts_slice = F.col("previous").isNull()
    first_rows = (
        lagged.filter(starts_slice | F.col("ends_slice"))
        .withColumn(
            "bridged", F.lag(lag_struct).over(Window.partitionBy(key).orderBy("ts"))
        )
        .filter(starts_slice)
        .select(*df.columns, F.col("bridged").alias("previous"))
    )
    return lagged.filter(~starts_slice).drop("ends_slice").unionByName(first_rows)


def with_position(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, a 1-based row number within each key. `order_by` must not produce ties."""
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses.
    slice_id = F.struct(key, F.spark_partition_id().alias("number"))
    sliced = materialize(
        df.repartitionByRange(key, *order_by).withColumn("slice", slice_id)
    )
    cumulative_window = Window.partitionBy(f"slice.{key}").orderBy("slice.number")
    preceding_count = F.sum("count").over(cumulative_window) - F.col("count")
    offsets = (
        sliced.groupBy("slice").count().select("slice", preceding_count.alias("offset"))
    )
    return (
        sliced.withColumn(
            "rank", F.row_number().over(Window.partitionBy("slice").orderBy(*order_by))
        )
        .join(offsets, "slice")
        .select(*df.columns, (F.col("offset") + F.col("rank")).alias("position"))
    )
