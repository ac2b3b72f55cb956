"""Streaming monitors for per-load data quality and meter inactivity."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.clock import HOUR
from meterlake.operators import quality
from meterlake.operators.balances import sum_columns
from meterlake.plans.scratch import materialize
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.batches import is_batch_committed, start_stream

SILENT_AFTER = 48 * HOUR


class QualityMonitor:
    """Maintains one `report` row per load as its readings arrive.

    `tallies` stores counts per load and reading key, so duplicates are detected however far apart they
    arrive. Each micro-batch reads and rewrites the counts only for the loads it contains.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tallies = warehouse.reading_tallies
        self.report = warehouse.quality_report

    def start(
        self, readings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over staged readings."""
        return start_stream(
            self.warehouse, "quality", readings, self.take, trigger_interval
        )

    def take(self, readings: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        load_ids = materialize(readings.select("load_id").distinct())
        if not is_batch_committed(self.tallies, batch_id):
            self.tallies.replace_loads(
                _merge_reading_counts(self.tallies.read(load_ids), readings),
                load_ids,
                batch_id,
            )
        self.report.replace_loads(
            _build_quality_report(self.tallies.read(load_ids)), load_ids, batch_id
        )


def _merge_reading_counts(reading_counts: DataFrame, readings: DataFrame) -> DataFrame:
    group_keys = ("load_id", *quality.READING_KEY)
    conditions = {
        "row_count": F.lit(True),
        "null_rows": reduce(
            or_,
            (quality.not_null(name).unexpected for name in quality.NOT_NULL_COLUMNS),
        ),
        "temperature_rows": quality.in_range().unexpected,
        "negative_rows": quality.at_least().unexpected,
    }
    new_counts = readings.select(
        *group_keys,
        *(F.when(cond, 1).otherwise(0).alias(name) for name, cond in conditions.items())
    )
    return (
        reading_counts.unionByName(new_counts)
        .groupBy(*group_keys)
        .agg(*sum_columns(*conditions))
    )


def _build_quality_report(reading_counts: DataFrame) -> DataFrame:
    row_count = F.col("row_count")
    violation_columns = ("null_rows", "temperature_rows", "negative_rows")
    return (
        reading_counts.groupBy("load_id")
        .agg(
            *sum_columns("row_count", *violation_columns),
            F.sum(F.when(row_count > 1, row_count).otherwise(0)).alias("duplicate_rows")
        )
        .withColumn("passed", F.greatest("duplicate_rows", *violation_columns) == 0)
    )


class MeterMonitor:
    """Maintains one `status` row per meter: "never" (no readings), "silent" or "active".

    Spark's state store holds only a count and the latest reading per meter, so it does not grow over time.
    Inactivity is measured against the latest reading across all meters, so each micro-batch evaluates every
    meter, but only upserts those with new readings or a changed status.
    """

    def __init__(self, warehouse: Warehouse, silent_after: int = SILENT_AFTER):
        self.warehouse = warehouse
        self.silent_after = silent_after
        self.status = warehouse.meter_status

    def start(
        self, measurements: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over measurements."""
        meter_stats = measurements.groupBy("meter_id").agg(
            F.count("*").alias("readings"),
            F.max("ts").alias("last_ts"),
            F.max_by("value", "ts").alias("last_value"),
        )
        return start_stream(
            self.warehouse,
            "meter_status",
            meter_stats,
            self.take,
            trigger_interval,
            output_mode="update",
        )

    def take(self, meter_stats: DataFrame, batch_id: int) -> None:
        """Update meter statuses from the aggregates that changed in one micro-batch."""
        stat_columns = ("readings", "last_ts", "last_value")
        # Spark commits its state as the batch is consumed, so consume it exactly once, even on a replay.
        updates = materialize(meter_stats).select(
            "meter_id", F.struct(*stat_columns).alias("heard")
        )
        if is_batch_committed(self.status, batch_id):
            return
        meters = self.warehouse.meters.read().select(
            "meter_id", F.col("external_code").alias("meter_code")
        )
        merged = (
            meters.join(
                self.status.read().select("meter_id", *stat_columns, "status"),
                "meter_id",
                "left",
            )
            .join(updates, "meter_id", "left")
            .withColumns(
                {name: F.coalesce(F.col("heard")[name], name) for name in stat_columns}
            )
            .fillna({"readings": 0})
        )
        max_ts = merged.agg(F.max("last_ts")).scalar()
        idle_micros = F.unix_micros(max_ts) - F.unix_micros("last_ts")
        status = (
            F.when(idle_micros > self.silent_after, "silent")
            .when(F.col("readings") > 0, "active")
            .otherwise("never")
        )
        classified = merged.withColumns(
            {"status_before": F.col("status"), "status": status}
        )
        has_changed = F.isnotnull("heard") | ~F.col("status").eqNullSafe(
            F.col("status_before")
        )
        self.status.revise(classified.filter(has_changed), batch_id)
