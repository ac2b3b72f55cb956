"""Publishing jobs: refresh the balance tables, register views and export data for consumers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import DAYTIME, SEASONS
from meterlake.operators import balances, features, quality, reports
from meterlake.plans.scratch import materialize
from meterlake.sources.catalog import current_rows, quoted, utc_date_sql
from meterlake.sources.database import Database
from meterlake.sources.datasets import CORE_TABLES, Core
from meterlake.sources.warehouse import Warehouse

# Feature view -> (non-null key columns, whether the composite key must be unique).
FEATURE_TESTS = {
    "ml_daily_by_building": (("ts", "building_code"), True),
    "ml_hourly_by_building": (("ts", "building_code"), True),
    "ml_hourly_by_district": (("ts", "district_id"), False),
}

_BUILDING_FEATURES_VIEW = f"""
SELECT ts, building_code, supply, `return`, consumption, loss,
    IF(utc_hour >= {DAYTIME[0]} AND utc_hour < {DAYTIME[1]}, 'day', 'night') AS day_night,
    month(utc_day) AS month,
    array{SEASONS}[month(utc_day) % 12 DIV 3] AS season,
    weekday(utc_day) >= 5 AS is_weekend
FROM (SELECT *, {utc_date_sql("ts")} AS utc_day, pmod(unix_seconds(ts), 86400) DIV 3600 AS utc_hour FROM balance)
"""

# Spark SQL definitions of the published views. Each {table} placeholder expands to a query for its current rows.
VIEWS = {
    "measurements_flat": """
        SELECT measurement_id, building_code, itp_code, meter_code, coalesce(metric, unit, '') AS metric,
            ts AS `timestamp`, value, unit, inserted_at
        FROM ({measurements}) LEFT JOIN (
            SELECT meter_id, b.external_code AS building_code, i.external_code AS itp_code,
                m.external_code AS meter_code, metric, unit
            FROM ({meters}) m LEFT JOIN ({itps}) i USING (itp_id) LEFT JOIN ({buildings}) b USING (building_id)
        ) USING (meter_id)
    """,
    "daily_balance": "{daily_balance}",
    "hourly_balance": "{hourly_balance}",
    "ml_daily_by_building": "WITH balance AS (SELECT *, day AS ts FROM ({daily_balance}))"
    + _BUILDING_FEATURES_VIEW,
    "ml_hourly_by_building": "WITH balance AS (SELECT *, hour AS ts FROM ({hourly_balance}))"
    + _BUILDING_FEATURES_VIEW,
    "ml_hourly_by_district": """
        SELECT hour AS ts, district_id, count(*) AS buildings_reporting, sum(consumption) AS sum_consumption,
            sum(supply) AS sum_supply, sum(`return`) AS sum_return, avg(loss) AS avg_loss
        FROM ({hourly_balance}) JOIN ({buildings}) ON building_code = external_code
        GROUP BY hour, district_id ORDER BY ts, district_id NULLS LAST
    """,
}


def publish(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Refresh both balance tables, then update the views. A failed refresh leaves the existing views in place."""
    refresh_balances(warehouse, rebuild)
    register_views(warehouse)


def refresh_balances(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Incrementally refresh the hourly and daily balance tables.

    Only days whose measurements changed since the last publish are rewritten. `rebuild` forces
    a full refresh, which is required after an existing meter or ITP is reassigned to a different parent.
    """
    hierarchy = warehouse.hierarchy()
    warehouse.hourly_balance.refresh_from(
        warehouse.measurements,
        lambda df: balances.hourly_balance(Core(*hierarchy, df)),
        rebuild,
    )
    warehouse.daily_balance.refresh_from(
        warehouse.hourly_balance, balances.daily_from_hourly
    )


def register_views(warehouse: Warehouse) -> None:
    """Create or replace `VIEWS` over the current rows, visible to every session that shares the Spark catalog."""
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(warehouse.namespace)}")
    table_names = (*CORE_TABLES, "hourly_balance", "daily_balance")
    queries = {
        name: current_rows(getattr(warehouse, name), warehouse.namespace)
        for name in table_names
    }
    for view, definition in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name(warehouse, view)} AS {definition.format(**queries)}"
        )


def view_name(warehouse: Warehouse, view: str) -> str:
    """Return the fully qualified name of a view in `VIEWS`."""
    return f"{quoted(warehouse.namespace)}.{view}"


def publish_features(warehouse: Warehouse) -> None:
    """Publish all views and write the hourly calendar for the days that have a balance."""
    publish(warehouse)
    warehouse.calendar.overwrite(
        features.hourly_calendar_for_days(warehouse.daily_balance.read(), "day")
    )


def check_feature_views(warehouse: Warehouse) -> DataFrame:
    """Run `FEATURE_TESTS` against the registered views and return the results. Failed checks do not raise."""
    views = {
        view: warehouse.spark.table(view_name(warehouse, view))
        for view in FEATURE_TESTS
    }
    results = (
        quality.check_key(views[view], key_cols, unique).select(
            F.lit(view).alias("model"), "*"
        )
        for view, (key_cols, unique) in FEATURE_TESTS.items()
    )
    return reduce(DataFrame.unionByName, results)


def export_monthly_report(warehouse: Warehouse) -> DataFrame:
    """Export the monthly balances as CSV, overwriting the previous export, and return them."""
    report = materialize(reports.monthly_balances(warehouse.core()))
    warehouse.monthly_report.overwrite(
        report.orderBy("month", "district_id", "building_code", "itp_code", "level")
    )
    return report


def export_tables(
    warehouse: Warehouse, database: Database, table_names: Iterable[str]
) -> None:
    """Publish, then export the given core tables and views to the database, overwriting existing copies."""
    tables = [database.table(name) for name in table_names]
    publish(warehouse)
    core = warehouse.core()._asdict()
    for table in tables:
        table.write(
            core[table.name]
            if table.name in core
            else warehouse.spark.table(view_name(warehouse, table.name))
        )
