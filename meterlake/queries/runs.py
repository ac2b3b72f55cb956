"""Entry points for each run mode of the main ETL job, from raw files to balances."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import hour_start
from meterlake.jobs import etl
from meterlake.operators import balances, gating, loading
from meterlake.operators.parsing import LOCAL_OFFICES_PROFILE, SourceProfile
from meterlake.queries.loading import sql_valid_loads, sql_with_defaults
from meterlake.sources.datasets import CORE_TABLES, read_table
from meterlake.sources.files import FileArchive
from meterlake.sources.load_table import LoadSelection
from meterlake.sources.warehouse import Warehouse, create_warehouse_from_dataset


def etl_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Register, stage, enrich, load and publish all source files, and return the daily balances."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    etl.run_etl(warehouse, read_table(spark, folder, "raw_files"))
    return warehouse.daily_balance.read()


def etl_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ETL without writing to the core tables, and report the expected outcome for each file."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    run = etl.run_etl(
        warehouse, read_table(spark, folder, "raw_files"), etl.RunOptions(dry_run=True)
    )
    return run.report().select(
        "file_path", "status", "row_count", "bad_rows", "rows_staged"
    )


def reparse_registered_loads(
    spark: SparkSession,
    folder: str,
    loads: LoadSelection | None = None,
    profile: SourceProfile = LOCAL_OFFICES_PROFILE,
) -> DataFrame:
    """Do a dry run, reparse its loads (all by default) with a corrected profile, and load the valid ones."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    files = read_table(spark, folder, "raw_files")
    dry_run = etl.run_etl(warehouse, files, etl.RunOptions(dry_run=True))
    report_before = dry_run.report().select(
        "load_id", F.col("status").alias("status_before")
    )
    report_after = etl.reparse(
        warehouse, files, dry_run.loads if loads is None else loads, profile
    ).report()
    staged_counts = (
        warehouse.staged.read()
        .groupBy("load_id")
        .agg(F.count("*").alias("rows_staged"))
    )
    inserted_by_load = warehouse.measurements.appended_since().groupBy("load_id")
    count_columns = ["rows_staged", "rows_inserted"]
    return (
        report_after.drop("rows_staged")
        .join(report_before, "load_id")
        .join(staged_counts, "load_id", "left")
        .join(
            inserted_by_load.agg(
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
            ),
            "load_id",
            "left",
        )
        .select(
            "file_path",
            "status_before",
            "status",
            "bad_rows",
            *count_columns,
            "first_ts",
            "last_ts",
        )
        .fillna(0, count_columns)
    )


def etl_single_load(
    spark: SparkSession, folder: str, load_id: str | None = None
) -> DataFrame:
    """Enrich, load and publish one staged load (the largest valid one by default), flagging inserted rows."""
    warehouse = create_warehouse_from_dataset(
        spark, folder, "parsed_readings", *CORE_TABLES
    )
    if load_id is None:
        load_id = _find_largest_valid_load(warehouse.staged.read())
    if load_id is not None:
        etl.run_etl(
            warehouse, options=etl.RunOptions(["enrich", "load", "publish"], load_id)
        )
    join_keys = ["load_id", "row_num"]
    inserted = warehouse.measurements.appended_since().select(
        *join_keys, F.lit(True).alias("inserted")
    )
    return (
        loading.apply_defaults(warehouse.staged.read(load_id))
        .join(warehouse.reading_times.read(), join_keys)
        .join(inserted, join_keys, "left")
        .select(*join_keys, "meter_code", "ts", "value", "ts_hour", "inserted")
        .fillna({"inserted": False})
    )


def _find_largest_valid_load(readings: DataFrame) -> str | None:
    valid_loads = gating.validate_loads(readings).filter("accepted")
    largest_load = valid_loads.orderBy(F.desc("row_count"), "load_id").first()
    return largest_load and largest_load.load_id


def etl_resume_after_stop(
    spark: SparkSession, folder: str, stop_after: str = "meters"
) -> DataFrame:
    """Simulate a failure after the `stop_after` table is written, rerun the ETL, and summarize each meter."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    files = read_table(spark, folder, "raw_files")
    with suppress(etl.RunStopped):
        etl.run_etl(
            Warehouse(
                spark, warehouse.root, warehouse.history, etl.stop_after(stop_after)
            ),
            files,
        )
    etl.run_etl(warehouse, files)
    return balances.meter_summary(warehouse.core())


def etl_today(
    spark: SparkSession, folder: str, today: date = date(2025, 4, 16)
) -> DataFrame:
    """Run the ETL on one day's folder, and return the hourly balances that have new readings."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    etl.run_day(warehouse, FileArchive(read_table(spark, folder, "raw_files")), today)
    hourly_balances = balances.with_new_readings(
        warehouse.hourly_balance.read(), warehouse.additions(), hour=hour_start("ts")
    )
    return hourly_balances.filter(F.col("new_readings") > 0).select(
        "building_code", "hour", "new_readings", *balances.FIGURES
    )


def backfill_range(
    spark: SparkSession,
    folder: str,
    start: date = date(2025, 4, 9),
    end: date = date(2025, 4, 14),
) -> DataFrame:
    """Backfill a date range from its daily folders, and report file and row counts per date."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    return etl.backfill(
        warehouse, FileArchive(read_table(spark, folder, "raw_files")), start, end
    )


ETL_SINGLE_LOAD_SQL = f"""
WITH chosen AS (
    SELECT load_id FROM parsed_readings WHERE load_id IN {sql_valid_loads("parsed_readings")}
    GROUP BY load_id ORDER BY count(*) DESC, load_id LIMIT 1
)
SELECT load_id, row_num, meter_code, ts, value, date_trunc('hour', ts) AS ts_hour,
    row_num = min(row_num) OVER (PARTITION BY meter_code, ts) AND NOT EXISTS (
        SELECT 1 FROM measurements x JOIN meters m USING (meter_id)
        WHERE m.external_code = r.meter_code AND x.ts = r.ts) AS inserted
FROM {sql_with_defaults("parsed_readings")} r SEMI JOIN chosen USING (load_id)
"""
