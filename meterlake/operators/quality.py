"""The data quality suite for staged readings and the generic checks it is built from."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake import schemas
from meterlake.functions.vocabulary import NON_NEGATIVE, TEMPERATURES
from meterlake.plans.counting import count_by
from meterlake.plans.joins import join_summary

EXPECTED_COLUMNS = tuple(schemas.column_names(schemas.CHECKED_READINGS))
NOT_NULL_COLUMNS = ("ts", "building_code", "itp_code", "meter_code", "metric", "value")
READING_KEY = ("ts", "meter_code", "metric", "source_file")
UNIQUE_READING = "unique_reading"
ORDERED_COLUMNS = "ordered_columns"

# Expected operating range in degrees Celsius; narrower than the plausible range.
EXPECTED_TEMPERATURE = (-20.0, 150.0)
SAMPLE_SIZE = 20


@dataclass(frozen=True)
class RowCheck:
    """A row-level data quality check. `observed` is an optional expression whose minimum is reported."""

    name: str
    evaluated: Column
    unexpected: Column
    observed: Column | None = None


def not_null(column: str) -> RowCheck:
    """Build a check that the column is not null."""
    return RowCheck(f"not_null_{column}", F.lit(True), F.col(column).isNull())


def in_range(
    name: str = "temperature_range",
    metrics: Sequence[str] = TEMPERATURES,
    bounds: tuple[float, float] = EXPECTED_TEMPERATURE,
) -> RowCheck:
    """Build a check that values of the given metrics are within the inclusive bounds. NaN fails."""
    evaluated = _has_metric_value(metrics)
    return RowCheck(name, evaluated, evaluated & ~F.col("value").between(*bounds))


def at_least(
    name: str = "non_negative",
    metrics: Sequence[str] = NON_NEGATIVE,
    minimum: float = 0.0,
) -> RowCheck:
    """Build a check that no value of the given metrics is below the minimum. NaN passes."""
    evaluated = _has_metric_value(metrics)
    value = F.col("value")
    return RowCheck(
        name,
        evaluated,
        evaluated & (value < minimum),
        F.when(evaluated & ~F.isnan(value), value),
    )


def reading_checks() -> list[RowCheck]:
    """Return the suite's row-level checks."""
    return [*map(not_null, NOT_NULL_COLUMNS), in_range(), at_least()]


def run_row_checks(
    df: DataFrame, checks: Sequence[RowCheck], by: Sequence[str] = ("load_id",)
) -> DataFrame:
    """Run all checks in a single aggregation and return one result per group and check."""
    results = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.count_if(check.evaluated).alias("evaluated"),
            F.count_if(check.unexpected).alias("unexpected"),
            (
                F.lit(None).cast("double")
                if check.observed is None
                else F.min(check.observed)
            ).alias("observed_min"),
        )
        for check in checks
    )
    return _with_success(
        df.groupBy(*by)
        .agg(F.array(*results).alias("results"))
        .select(*by, F.inline("results"))
    )


def run_unique_check(
    df: DataFrame,
    name: str = UNIQUE_READING,
    key: Sequence[str] = READING_KEY,
    by: Sequence[str] = ("load_id",),
) -> DataFrame:
    """Check key uniqueness per group, counting every row with a duplicate key as unexpected."""
    key_count = F.col("count")
    results = (
        count_by(df, list(dict.fromkeys([*by, *key])))
        .groupBy(*by)
        .agg(
            F.lit(name).alias("check_name"),
            F.zeroifnull(F.sum(key_count)).alias("evaluated"),
            F.zeroifnull(F.sum(F.when(key_count > 1, key_count))).alias("unexpected"),
            F.lit(None).cast("double").alias("observed_min"),
        )
    )
    return _with_success(results)


def run_suite(readings: DataFrame) -> DataFrame:
    """Run the row-level and uniqueness checks for each load."""
    return run_row_checks(readings, reading_checks()).unionByName(
        run_unique_check(readings)
    )


def failure_samples(
    readings: DataFrame, results: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `sample_size` failing rows per load and check, with the total failure count from `results`.

    Both rank limits are applied within each task before their shuffle, so neither a very large load nor a
    heavily duplicated reading causes a skewed partition.
    """
    sample_columns = ("row_num", "ts", "meter_code", "metric", "value")
    failed_checks = F.array(
        *(F.when(check.unexpected, check.name) for check in reading_checks())
    )
    failed_rows = readings.select(
        "load_id", F.explode(failed_checks).alias("check_name"), *sample_columns
    ).filter(F.col("check_name").isNotNull())
    key_window = Window.partitionBy("load_id", *READING_KEY)
    duplicates = (
        _limit_per_group(readings, ("load_id", *READING_KEY), max(sample_size, 2))
        .withColumn("copies", F.count("*").over(key_window))
        .filter(F.col("copies") > 1)
        .select("load_id", F.lit(UNIQUE_READING).alias("check_name"), *sample_columns)
    )
    result_key = ["load_id", "check_name"]
    counts = results.filter(~F.col("success")).select(*result_key, "unexpected")
    return _limit_per_group(
        failed_rows.unionByName(duplicates), result_key, sample_size
    ).join(counts, result_key)


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find readings duplicated within a source file, across loads, and count their rows, loads and distinct values.

    Candidates are first identified by key hash, so most rows are shuffled as just eight bytes.
    """
    hashed = readings.withColumn("key_hash", F.xxhash64(*READING_KEY))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1).drop("count")
    )
    return (
        join_summary(hashed, duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("load_id").alias("loads"),
            F.count_distinct("value").alias("distinct_values"),
        )
        .filter(F.col("row_count") > 1)
    )


def check_key(df: DataFrame, key: Sequence[str], unique: bool) -> DataFrame:
    """Count nulls in each key column and, if `unique` is set, duplicate non-null keys. Return one row per `test`."""
    key_count = F.col("count")
    failures = {
        f"not_null_{name}": F.sum(F.when(F.col(name).isNull(), key_count))
        for name in key
    }
    if unique:
        all_non_null = reduce(and_, (F.col(name).isNotNull() for name in key))
        failures["unique_key"] = F.count_if(all_non_null & (key_count > 1))
    counts = {"row_count": F.sum(key_count), **failures}
    return (
        df.groupBy(*key)
        .count()
        .agg(*(F.zeroifnull(count).alias(name) for name, count in counts.items()))
        .unpivot("row_count", list(failures), "test", "failures")
        .select(
            "test", "row_count", "failures", (F.col("failures") == 0).alias("passed")
        )
    )


def compare_columns(
    df: DataFrame, expected: Sequence[str] = EXPECTED_COLUMNS
) -> DataFrame:
    """Compare expected and actual column names by position."""
    pairs = F.arrays_zip(
        F.lit(list(expected)).alias("expected"), F.lit(df.columns).alias("found")
    )
    positions = df.sparkSession.range(1, numPartitions=1).select(F.posexplode(pairs))
    return positions.select((F.col("pos") + 1).alias("position"), "col.*").withColumn(
        "matches", F.col("expected").eqNullSafe(F.col("found"))
    )


def with_column_check(results: DataFrame, comparison: DataFrame) -> DataFrame:
    """Append the table-level `compare_columns` outcome to the suite's results, once per load."""
    column_count, mismatch_count = comparison.agg(
        F.count("*"), F.count_if(~F.col("matches"))
    ).first()
    outcome = {
        "check_name": ORDERED_COLUMNS,
        "evaluated": column_count,
        "unexpected": mismatch_count,
    }
    per_load = results.filter(F.col("check_name") == UNIQUE_READING)
    return results.unionByName(
        _with_success(
            per_load.withColumns({name: F.lit(outcome[name]) for name in outcome})
        )
    )


def _has_metric_value(metrics: Sequence[str]) -> Column:
    return F.col("metric").isin(*metrics) & F.col("value").isNotNull()


def _with_success(results: DataFrame) -> DataFrame:
    return results.withColumn("success", F.col("unexpected") == 0)


def _limit_per_group(
    df: DataFrame, group_columns: Sequence[str], limit: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy("row_num"))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit).drop("rank")
