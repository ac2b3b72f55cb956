"""Tests for exporting results to the catalog, databases and CSV files. The database is embedded in the test JVM."""

from datetime import date

import pytest
from meterlake.jobs.publishing import export_monthly_report, publish
from meterlake.sources.datasets import CORE_TABLES
from meterlake.sources.warehouse import create_warehouse_from_dataset
from tests.support.builders import at
from tests.support.compare import assert_same_rows

HOURLY_ROWS = [
    (None, at("1969-12-31 23:00"), 0.1, 0.2, 1e-300, 0.1 - 0.2),
    ("Дом 'с кавычкой' " * 4000, at("2025-10-26 01:00"), 1e300, 0.0, 0.0, 1e300),
    ("", at("2025-10-26 00:00:00.000001"), 1 / 3, 0.0, 0.0, 1 / 3),
]


def test_monthly_export_overwrites_previous_report(spark, odd_data):
    warehouse = create_warehouse_from_dataset(spark, odd_data, *CORE_TABLES)
    export_monthly_report(warehouse)
    warehouse.buildings.overwrite(
        warehouse.buildings.read()
        .replace("AB1", ' Дом "А", 1 ')
        .filter("building_id < 'b3'")
    )
    report = export_monthly_report(warehouse)
    assert_same_rows(warehouse.monthly_report.read(), report)
    assert (
        spark.read.csv(f"{warehouse.root}/exports/monthly_balance", header=True).count()
        == report.count()
    )
