"""Calendar dimension and feature views for machine learning."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs import publishing
from meterlake.operators import balances, features
from meterlake.plans.scratch import materialize
from meterlake.queries.balances import (
    DAILY_BALANCE_SQL,
    HOURLY_BALANCE_SQL,
    daily_balance,
    hourly_balance,
)
from meterlake.sources.datasets import CORE_TABLES, read_core, read_table
from meterlake.sources.warehouse import create_warehouse_from_dataset


def time_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Build an hourly calendar covering every day from the first measurement to the last."""
    return features.hourly_calendar(read_table(spark, folder, "measurements"), "ts")


def join_time_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Join hourly balances to a calendar table covering the days that have measurements."""
    calendar = materialize(
        features.hourly_calendar_for_days(
            read_table(spark, folder, "measurements"), "ts"
        )
    )
    return features.building_features(hourly_balance(spark, folder), "hour", calendar)


def balances_with_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly balances for existing buildings, enriched with building ID and district."""
    return features.with_district(
        hourly_balance(spark, folder), read_table(spark, folder, "buildings")
    )


def ml_daily_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily balances per building with calendar attributes."""
    return features.building_features(daily_balance(spark, folder), "day")


def ml_hourly_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly balances per building with calendar attributes."""
    return features.building_features(hourly_balance(spark, folder), "hour")


def ml_hourly_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly totals, reporting building count and mean loss per district, sorted by hour and district."""
    return features.sort_district_features(
        features.district_features(balances.hourly_totals(read_core(spark, folder)))
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly consumption per building with lags and trailing means, without look-ahead leakage."""
    return features.lag_features(hourly_balance(spark, folder))


def build_feature_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish balances and the calendar, register the three feature views, and return their data quality results."""
    warehouse = create_warehouse_from_dataset(spark, folder, *CORE_TABLES)
    publishing.publish_features(warehouse)
    return publishing.check_feature_views(warehouse)


_CALENDAR_COLUMNS = """
    if(hour(ts) BETWEEN 7 AND 21, 'day', 'night') AS day_night, month(ts)::INT AS month,
    CASE WHEN month(ts) IN (12, 1, 2) THEN 'winter' WHEN month(ts) < 6 THEN 'spring'
        WHEN month(ts) < 9 THEN 'summer' ELSE 'autumn' END AS season,
    isodow(ts) > 5 AS is_weekend
"""

TIME_ATTRIBUTES_SQL = f"""
SELECT ts, {_CALENDAR_COLUMNS}
FROM (
    SELECT unnest(generate_series(
        date_trunc('day', min(ts)), date_trunc('day', max(ts)) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS ts
    FROM measurements)
"""

BALANCES_WITH_DISTRICT_SQL = f"""
SELECT h.*, building_id, district_id
FROM ({HOURLY_BALANCE_SQL}) h JOIN buildings ON external_code = building_code
"""

ML_DAILY_BY_BUILDING_SQL = (
    f"SELECT day AS ts, * EXCLUDE (day), {_CALENDAR_COLUMNS} FROM ({DAILY_BALANCE_SQL})"
)

ML_HOURLY_BY_BUILDING_SQL = f"""
SELECT hour AS ts, * EXCLUDE (hour), {_CALENDAR_COLUMNS} FROM ({HOURLY_BALANCE_SQL})
"""

ML_HOURLY_BY_DISTRICT_SQL = f"""
SELECT hour AS ts, district_id, count(DISTINCT building_id) AS buildings_reporting,
    sum(consumption) AS sum_consumption, sum(supply) AS sum_supply, sum("return") AS sum_return,
    avg(loss) AS avg_loss
FROM ({BALANCES_WITH_DISTRICT_SQL}) GROUP BY ALL ORDER BY ts, district_id NULLS LAST
"""

LAG_FEATURES_SQL = f"""
WITH h AS MATERIALIZED (SELECT * FROM ({HOURLY_BALANCE_SQL}) WHERE building_code IS NOT NULL)
SELECT h.building_code, h.hour AS ts, h.consumption, a.consumption AS consumption_lag_1h,
    b.consumption AS consumption_lag_24h, c.consumption AS consumption_lag_168h,
    count(*) OVER past AS hours_24h, avg(h.consumption) OVER past AS consumption_mean_24h,
    avg(h.loss) OVER past AS loss_mean_24h
FROM h
LEFT JOIN h a ON a.building_code = h.building_code AND a.hour = h.hour - INTERVAL 1 HOUR
LEFT JOIN h b ON b.building_code = h.building_code AND b.hour = h.hour - INTERVAL 24 HOUR
LEFT JOIN h c ON c.building_code = h.building_code AND c.hour = h.hour - INTERVAL 168 HOUR
WINDOW past AS (PARTITION BY h.building_code ORDER BY h.hour
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""


def _sql_view_tests(name: str, view_sql: str, entity_key: str) -> list[str]:
    failure_exprs = {
        f"not_null_{column}": f"count(*) - count({column})"
        for column in ("ts", entity_key)
    }
    if entity_key == "building_code":
        failure_exprs["unique_key"] = f"""(SELECT count(*) FROM (
            SELECT 1 FROM ({view_sql}) WHERE building_code IS NOT NULL
            GROUP BY ts, building_code HAVING count(*) > 1))"""
    return [
        f"SELECT '{name}' AS model, '{test_name}' AS test, count(*) AS row_count, {failure_expr} AS failures FROM ({view_sql})"
        for test_name, failure_expr in failure_exprs.items()
    ]


_VIEW_TESTS = [
    *_sql_view_tests("ml_daily_by_building", ML_DAILY_BY_BUILDING_SQL, "building_code"),
    *_sql_view_tests(
        "ml_hourly_by_building", ML_HOURLY_BY_BUILDING_SQL, "building_code"
    ),
    *_sql_view_tests("ml_hourly_by_district", ML_HOURLY_BY_DISTRICT_SQL, "district_id"),
]

BUILD_FEATURE_VIEWS_SQL = (
    f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(_VIEW_TESTS)})"
)
