"""Data quality checks on parsed readings, the registry and the core model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.vocabulary import NON_NEGATIVE, is_plausible
from meterlake.jobs.quality import QualityRun
from meterlake.operators import audits, quality
from meterlake.sources.datasets import read_core, read_table, table_path
from meterlake.sources.warehouse import create_warehouse_from_dataset


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parsed_readings")


def _read_with_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "parsed_readings"))


def flag_implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each parsed value is physically plausible for its metric."""
    plausible = is_plausible(F.col("metric"), F.col("value")).alias("plausible")
    return _readings(spark, folder).select("load_id", "row_num", "metric", plausible)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored columns of the parsed readings with those the quality suite expects."""
    return quality.compare_columns(_read_with_inferred_schema(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column, per load."""
    checks = [quality.not_null(name) for name in quality.NOT_NULL_COLUMNS]
    return quality.run_row_checks(_readings(spark, folder), checks).drop("observed_min")


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count temperatures outside the expected operating range, per load."""
    return quality.run_row_checks(_readings(spark, folder), [quality.in_range()]).drop(
        "observed_min"
    )


def check_min(spark: SparkSession, folder: str) -> DataFrame:
    """Count negative flow, volume and runtime values and report the observed minimum, per load."""
    return quality.run_row_checks(_readings(spark, folder), [quality.at_least()])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate readings within each source file and count their distinct values."""
    return quality.find_duplicate_readings(_readings(spark, folder))


def quality_checkpoint(
    spark: SparkSession,
    folder: str,
    load_id: str | None = None,
    run_name: str = "all_loads",
) -> DataFrame:
    """Run the suite on one or all loads, saving results, samples and the column comparison under `run_name`."""
    run = QualityRun(create_warehouse_from_dataset(spark, folder), run_name)
    return run.check(_read_with_inferred_schema(spark, folder), load_id).results.read()


def quality_failure_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 failing rows per load and check, with the total failure count."""
    readings = _readings(spark, folder)
    return quality.failure_samples(readings, quality.run_suite(readings))


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count primary, unique and foreign key violations in the four core tables."""
    return audits.audit_keys(read_core(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the registry with parsed rows to find missing, truncated, unregistered and duplicate loads."""
    return audits.reconcile_loads(
        read_table(spark, folder, "load_registry"), _readings(spark, folder)
    )


PLAUSIBLE_SQL = f"""(CASE WHEN value IS NULL THEN false WHEN metric IN ('T1', 'T2') THEN value BETWEEN -50 AND 200
    WHEN metric IN {NON_NEGATIVE} THEN value >= 0 AND NOT isnan(value) ELSE true END)"""

_NOT_NULL_VERDICTS = " UNION ALL ".join(
    f"SELECT *, 'not_null_{name}', true, {name} IS NULL FROM parsed_readings"
    for name in quality.NOT_NULL_COLUMNS
)

# One row for each parsed reading and check.
ROW_VERDICTS_SQL = f"""(
    SELECT *, 'unique_reading' AS check_name, true AS judged,
        count(*) OVER (PARTITION BY load_id, ts, meter_code, metric, source_file) > 1 AS fails
    FROM parsed_readings
    UNION ALL SELECT *, 'temperature_range', metric IN ('T1', 'T2') AND value IS NOT NULL AS judged,
        judged AND (isnan(value) OR value < -20 OR value > 150) FROM parsed_readings
    UNION ALL SELECT *, 'non_negative', metric IN {NON_NEGATIVE} AND value IS NOT NULL AS judged,
        judged AND value < 0 FROM parsed_readings
    UNION ALL {_NOT_NULL_VERDICTS})"""

FLAG_IMPLAUSIBLE_VALUES_SQL = f"""
SELECT load_id, row_num, metric, {PLAUSIBLE_SQL} AS plausible FROM parsed_readings
"""

CHECK_COLUMNS_SQL = f"""
SELECT (row_number() OVER ())::INT AS position, expected, found, expected IS NOT DISTINCT FROM found AS matches
FROM (SELECT unnest({list(quality.EXPECTED_COLUMNS)}) AS expected)
POSITIONAL JOIN (SELECT column_name AS found FROM (DESCRIBE parsed_readings))
"""

QUALITY_CHECKPOINT_SQL = f"""
SELECT load_id, check_name, count(*) FILTER (judged) AS evaluated, count(*) FILTER (fails) AS unexpected,
    min(value) FILTER (judged AND check_name = 'non_negative' AND NOT isnan(value)) AS observed_min,
    unexpected = 0 AS success
FROM {ROW_VERDICTS_SQL} GROUP BY load_id, check_name
"""

CHECK_NOT_NULL_SQL = f"""
SELECT * EXCLUDE (observed_min) FROM ({QUALITY_CHECKPOINT_SQL}) WHERE starts_with(check_name, 'not_null')
"""

CHECK_RANGE_SQL = f"""
SELECT * EXCLUDE (observed_min) FROM ({QUALITY_CHECKPOINT_SQL}) WHERE check_name = 'temperature_range'
"""

CHECK_MIN_SQL = (
    f"SELECT * FROM ({QUALITY_CHECKPOINT_SQL}) WHERE check_name = 'non_negative'"
)

CHECK_UNIQUE_SQL = """
SELECT ts, meter_code, metric, source_file, count(*) AS row_count, count(DISTINCT load_id) AS loads,
    count(DISTINCT value) AS distinct_values
FROM parsed_readings GROUP BY ALL HAVING count(*) > 1
"""

QUALITY_FAILURE_SAMPLES_SQL = f"""
SELECT load_id, check_name, row_num, ts, meter_code, metric, value,
    count(*) OVER (PARTITION BY load_id, check_name) AS unexpected
FROM {ROW_VERDICTS_SQL} WHERE fails
QUALIFY row_number() OVER (PARTITION BY load_id, check_name ORDER BY row_num) <= 20
"""

_KEY_AUDITS = [
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS rows_checked,
        count(*) FILTER (broken) AS violations FROM (SELECT {violation_expr} AS broken FROM {table})"""
    for table, rule, violation_expr in (
        ("buildings", "primary_key", "count(*) OVER (PARTITION BY building_id) > 1"),
        ("buildings", "unique_key", "count(*) OVER (PARTITION BY external_code) > 1"),
        ("itps", "primary_key", "count(*) OVER (PARTITION BY itp_id) > 1"),
        ("itps", "unique_key", "count(*) OVER (PARTITION BY external_code) > 1"),
        (
            "itps",
            "foreign_key",
            "building_id NOT IN (SELECT building_id FROM buildings)",
        ),
        ("meters", "primary_key", "count(*) OVER (PARTITION BY meter_id) > 1"),
        ("meters", "unique_key", "count(*) OVER (PARTITION BY external_code) > 1"),
        ("meters", "foreign_key", "itp_id NOT IN (SELECT itp_id FROM itps)"),
        (
            "measurements",
            "primary_key",
            "count(*) OVER (PARTITION BY measurement_id) > 1",
        ),
        ("measurements", "unique_key", "count(*) OVER (PARTITION BY meter_id, ts) > 1"),
        (
            "measurements",
            "foreign_key",
            "meter_id NOT IN (SELECT meter_id FROM meters)",
        ),
    )
]

CHECK_INTEGRITY_SQL = (
    f"SELECT *, violations = 0 AS passed FROM ({' UNION ALL '.join(_KEY_AUDITS)})"
)

LOAD_RECONCILIATION_SQL = """
SELECT load_id,
    CASE WHEN file_path IS NULL THEN 'unregistered' WHEN count(row_num) = 0 THEN 'not_parsed'
        WHEN row_count IS DISTINCT FROM count(row_num) THEN 'count_differs' ELSE 'ok' END AS status,
    row_count AS registered_rows, count(row_num) AS parsed_rows,
    count(*) FILTER (ts < detected_from OR ts > detected_to) AS outside_range,
    coalesce(same_path, 0) AS registrations
FROM (SELECT *, count(*) OVER (PARTITION BY file_path) AS same_path FROM load_registry)
FULL JOIN parsed_readings USING (load_id)
GROUP BY load_id, file_path, row_count, same_path
"""
