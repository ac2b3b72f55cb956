"""Size-based broadcast and partitioning decisions. Every broadcast hint is guarded by a check in this module."""

from math import ceil

from pyspark.sql import DataFrame

from meterlake.plans.scratch import materialize


def _sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files.

    This is an upper bound on the output of filters, aggregations and key joins. Catalyst's own estimate
    is unreliable for those plans because it multiplies the sizes of joined tables.
    """
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def broadcast_threshold(rows: DataFrame) -> int:
    """The bytes that the rows' session allows a broadcast: spark.sql.autoBroadcastJoinThreshold."""
    return _sql_conf(rows).autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input size is within the broadcast threshold."""
    return input_bytes(rows) <= broadcast_threshold(rows)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to get its actual size if its input is too large to broadcast; otherwise keep it lazy."""
    return rows if fits_broadcast(rows) else materialize(rows.hint("rebalance"))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before CPU-heavy work if the input fits in a single split."""
    return (
        rows.repartition(_default_parallelism(rows)) if _fits_one_task(rows) else rows
    )


def share_out(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key before CPU-heavy work, using an explicit count so AQE does not coalesce small partitions."""
    min_partitions = (
        0 if _fits_one_task(rows) else _sql_conf(rows).numShufflePartitions()
    )
    return rows.repartition(max(_default_parallelism(rows), min_partitions), *key)


def rebalance_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Co-locate rows by key before writing, splitting skewed keys across several tasks."""
    return (
        rows.repartition(_default_parallelism(rows), key)
        if _fits_one_task(rows)
        else rows.hint("rebalance", key)
    )


def task_count(rows: DataFrame, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to use all cores and stay within `rows_per_task`.

    Uses the row count because byte size is misleading for highly compressed data.
    """
    return max(_default_parallelism(rows), ceil(row_count / rows_per_task))


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _fits_one_task(rows: DataFrame) -> bool:
    return input_bytes(rows) <= _sql_conf(rows).filesMaxPartitionBytes()
