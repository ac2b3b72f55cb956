"""Skew-aware joins between a large DataFrame and a lookup table with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.plans.sizing import fits_broadcast, materialize_if_large


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `table` is small enough; otherwise use a shuffle join that can split hot keys."""
    key = [key] if isinstance(key, str) else list(key)
    return (
        rows.join(F.broadcast(table), key, how)
        if fits_broadcast(table)
        else skew_join(rows, table, key, how)
    )


def skew_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions.

    AQE only does so if both sides are shuffled for the join and no downstream step relies on its partitioning.
    Adding a temporary join key and dropping it immediately afterwards ensures both.
    """
    left, right = (df.withColumn("route", F.hash(*key)) for df in (rows, table))
    return left.join(right, [*key, "route"], how).drop("route")


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a filtered or aggregated table via `join_lookup`, measuring it first as it may fit in a broadcast."""
    return join_lookup(rows, materialize_if_large(summary), key, how)
