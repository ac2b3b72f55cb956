"""Queries that register files and stage, validate, enrich and replace their readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.jobs import quality, staging
from meterlake.jobs.etl import RunOptions, run_etl
from meterlake.operators.parsing import READING_COLUMNS
from meterlake.plans.joins import join_lookup
from meterlake.queries.loading import sql_valid_loads, sql_with_defaults
from meterlake.queries.quality import PLAUSIBLE_SQL
from meterlake.sources.datasets import read_table
from meterlake.sources.warehouse import Warehouse, create_warehouse_from_dataset


def _staged_with_path(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    paths = warehouse.registry.read().select("load_id", "file_path")
    rows = join_lookup(warehouse.staged.read(load_id), paths, "load_id", "left")
    return rows.select(
        "load_id", "file_path", "source_file", "row_num", *READING_COLUMNS
    )


def register_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Register one load per source file, with its row count and date range, and return the new loads."""
    warehouse = create_warehouse_from_dataset(spark, folder, "load_registry")
    run_etl(warehouse, read_table(spark, folder, "raw_files"), RunOptions(["ingest"]))
    return warehouse.registry.appended_since().drop(
        "inserted_at", "modified_at", "size_bytes"
    )


def stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and parse all source files, and return the readings from files with no invalid rows."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    run_etl(
        warehouse,
        read_table(spark, folder, "raw_files"),
        RunOptions(["ingest", "parse"]),
    )
    return _staged_with_path(warehouse)


def validate_staged_files(
    spark: SparkSession, folder: str, run_name: str = "after_staging"
) -> DataFrame:
    """Stage all source files, run all ten checks on the staging table, and return the saved results per file."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    run_etl(
        warehouse,
        read_table(spark, folder, "raw_files"),
        RunOptions(["ingest", "parse"]),
    )
    results = (
        quality.QualityRun(warehouse, run_name)
        .check_table(warehouse.staged)
        .results.read()
    )
    flagged_rows = F.count_if(F.col("quality") == "bad").alias("flagged_rows")
    flagged_counts = warehouse.staged.read().groupBy("load_id").agg(flagged_rows)
    load_passed = (
        F.bool_and("success").over(Window.partitionBy("load_id")).alias("load_passed")
    )
    return results.join(
        flagged_counts.join(warehouse.registry.read(), "load_id"), "load_id"
    ).select(
        "file_path",
        "check_name",
        "evaluated",
        "unexpected",
        "success",
        load_passed,
        "flagged_rows",
    )


def scan_load(
    spark: SparkSession, folder: str, load_id: str | None = None
) -> DataFrame:
    """Return the staged rows of one or all loads with their registered file path, sorted by load and row number."""
    warehouse = create_warehouse_from_dataset(
        spark, folder, "load_registry", "parsed_readings"
    )
    return _staged_with_path(warehouse, load_id).orderBy("load_id", "row_num")


def enrich_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write each parsed reading's hour, day of week and weekend flag to a separate table, and return it."""
    warehouse = create_warehouse_from_dataset(spark, folder, "parsed_readings")
    staging.enrich(warehouse)
    return warehouse.reading_times.read().drop("inserted_at")


def replace_load(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each load whose reparsed version has no invalid rows, and return the staging table."""
    warehouse = create_warehouse_from_dataset(spark, folder, "parsed_readings")
    staging.replace_staged(warehouse, read_table(spark, folder, "reparsed_readings"))
    return warehouse.staged.read().drop("quality", "reason", "inserted_at")


def reparse_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings added, changed or withdrawn by corrected files. Withdrawn readings are soft-deleted."""
    warehouse = create_warehouse_from_dataset(spark, folder, "parsed_readings")
    return staging.record_versions(
        warehouse, read_table(spark, folder, "reparsed_readings")
    )


def gate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine loads with any invalid row, store the rest, and return each load's validation result."""
    return quality.quarantine_loads(
        create_warehouse_from_dataset(spark, folder),
        read_table(spark, folder, "parsed_readings"),
    )


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine only invalid or implausible rows, store the rest, and return each row's validation result."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    quality.quarantine_invalid_rows(
        warehouse, read_table(spark, folder, "parsed_readings")
    )
    rows = warehouse.accepted.read().unionByName(warehouse.quarantine.read())
    return rows.select("load_id", "row_num", "quality", "reason")


SCAN_LOAD_SQL = """
SELECT load_id, file_path, r.* EXCLUDE (load_id)
FROM parsed_readings r LEFT JOIN load_registry USING (load_id) ORDER BY load_id, row_num
"""

ENRICH_TIME_SQL = """
SELECT load_id, row_num, date_trunc('hour', ts) AS ts_hour, (isodow(ts) - 1)::INT AS dow,
    isodow(ts) > 5 AS is_weekend
FROM parsed_readings
"""

REPLACE_LOAD_SQL = f"""
WITH sound AS {sql_valid_loads("reparsed_readings")}
SELECT * FROM parsed_readings ANTI JOIN sound USING (load_id)
UNION ALL SELECT * FROM reparsed_readings SEMI JOIN sound USING (load_id)
"""

_FIRST_COPIES = """
    SEMI JOIN sound USING (load_id) WHERE ts IS NOT NULL
    QUALIFY row_num = min(row_num) OVER (PARTITION BY load_id, meter_code, ts)
"""

REPARSE_CHANGES_SQL = f"""
WITH sound AS {sql_valid_loads("reparsed_readings")}
SELECT load_id, meter_code, ts,
    CASE WHEN o.row_num IS NULL THEN 'added' WHEN n.row_num IS NULL THEN 'withdrawn'
        WHEN o.value IS DISTINCT FROM n.value THEN 'changed' END AS change,
    o.value AS old_value, n.value AS new_value
FROM (SELECT * FROM {sql_with_defaults("parsed_readings")} {_FIRST_COPIES}) o
FULL JOIN (SELECT * FROM {sql_with_defaults("reparsed_readings")} {_FIRST_COPIES}) n
    USING (load_id, meter_code, ts)
WHERE change IS NOT NULL
"""

GATE_LOADS_SQL = """
SELECT load_id, NOT bool_or(bad) AS accepted, count(*) AS row_count, count(*) - count(ts) AS null_ts,
    count(*) - count(value) AS null_value, count(*) - count(unit) AS null_unit,
    min(row_num) FILTER (bad) AS first_bad_row
FROM (SELECT *, ts IS NULL OR value IS NULL OR unit IS NULL AS bad FROM parsed_readings) GROUP BY load_id
"""

QUARANTINE_ROWS_SQL = f"""
SELECT load_id, row_num, if(defects = '', 'ok', 'bad') AS quality, nullif(defects, '') AS reason
FROM (
    SELECT *, concat_ws(',', if(ts IS NULL, 'null_ts', NULL), if(value IS NULL, 'null_value', NULL),
        if(unit IS NULL, 'null_unit', NULL), if(value IS NULL OR {PLAUSIBLE_SQL}, NULL, 'implausible')) AS defects
    FROM parsed_readings)
"""
