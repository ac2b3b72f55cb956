"""Queries that run each streaming job until it has processed all available data in a dataset table."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.balances import FIGURES, with_lineage
from meterlake.plans.joins import join_lookup
from meterlake.queries.loading import added_readings
from meterlake.queries.quality import ROW_VERDICTS_SQL
from meterlake.sources.datasets import CORE_TABLES, stream_table
from meterlake.sources.warehouse import create_warehouse_from_dataset
from meterlake.streaming.balances import BalanceStream
from meterlake.streaming.ingest import FileStream, ReadingStream
from meterlake.streaming.monitors import MeterMonitor, QualityMonitor


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each file once, in arrival order, and return the new measurements with their lineage."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    FileStream(warehouse).start(
        stream_table(spark, folder, "raw_files")
    ).awaitTermination()
    additions = warehouse.additions()
    return (
        with_lineage(additions.measurements, additions)
        .transform(
            join_lookup,
            warehouse.registry.read().select("load_id", "file_path"),
            "load_id",
        )
        .select(
            "meter_code",
            "ts",
            "value",
            "building_code",
            "metric",
            "file_path",
            "row_num",
        )
    )


def stream_new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load a stream of parsed readings, deduplicated by meter and timestamp, and return the new measurements."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    ReadingStream(warehouse).start(
        stream_table(spark, folder, "parsed_readings")
    ).awaitTermination()
    return added_readings(warehouse)


def _run_balance_stream(
    spark: SparkSession, folder: str, **options: bool
) -> BalanceStream:
    stream = BalanceStream(
        create_warehouse_from_dataset(spark, folder, "buildings", "itps", "meters"),
        **options,
    )
    stream.start(stream_table(spark, folder, "measurements")).awaitTermination()
    return stream


def stream_hourly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly balances from a stream of measurements, including arbitrarily late data."""
    return (
        _run_balance_stream(spark, folder)
        .hourly.read()
        .select("building_code", "hour", *FIGURES)
    )


def stream_district_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly district features, with exact building counts, from a stream of measurements."""
    return _run_balance_stream(spark, folder, keep_districts=True).districts.read()


def stream_imbalance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imbalance alerts still active after the stream has applied all inserts, updates and retractions."""
    return _run_balance_stream(spark, folder, keep_alerts=True).alerts.read()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, duplicates and out-of-range values per load from a stream of parsed readings."""
    monitor = QualityMonitor(create_warehouse_from_dataset(spark, folder))
    monitor.start(stream_table(spark, folder, "parsed_readings")).awaitTermination()
    return monitor.report.read()


def stream_meter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track each meter's latest reading, and whether it has stopped reporting, from a stream of measurements."""
    monitor = MeterMonitor(create_warehouse_from_dataset(spark, folder, "meters"))
    monitor.start(stream_table(spark, folder, "measurements")).awaitTermination()
    return monitor.status.read().drop("meter_id", "revision")


LOAD_QUALITY_SQL = f"""
SELECT load_id, count(DISTINCT row_num) AS row_count,
    count(DISTINCT row_num) FILTER (fails AND starts_with(check_name, 'not_null')) AS null_rows,
    count(*) FILTER (fails AND check_name = 'unique_reading') AS duplicate_rows,
    count(*) FILTER (fails AND check_name = 'temperature_range') AS temperature_rows,
    count(*) FILTER (fails AND check_name = 'non_negative') AS negative_rows, NOT bool_or(fails) AS passed
FROM {ROW_VERDICTS_SQL} GROUP BY load_id
"""

METER_STATUS_SQL = """
SELECT external_code AS meter_code, count(ts) AS readings, max(ts) AS last_ts, arg_max(value, ts) AS last_value,
    CASE WHEN count(ts) = 0 THEN 'never'
        WHEN max(ts) + INTERVAL 48 HOUR < max(max(ts)) OVER () THEN 'silent' ELSE 'active' END AS status
FROM meters LEFT JOIN measurements USING (meter_id) GROUP BY meter_id, external_code
"""
