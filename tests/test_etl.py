"""Tests for the main ETL job: an end-to-end example, reruns, restarts and step selection."""

from datetime import date

import pytest

from meterlake import schemas
from meterlake.jobs import etl, publishing, staging
from meterlake.jobs.loading import update_districts
from meterlake.jobs.quality import QualityRun, quarantine_loads, quarantine_invalid_rows
from meterlake.operators.balances import daily_balance, daily_from_hourly
from meterlake.operators.loading import METER_BY_CHANNEL
from meterlake.operators.parsing import SourceProfile
from meterlake.sources.files import FileArchive
from meterlake.sources.warehouse import Warehouse
from tests.support.builders import (
    HEADER,
    at,
    make_csv,
    make_df,
    make_reading,
    make_sheet_xml,
    make_workbook,
)
from tests.support.compare import assert_same_rows, collect_rows

EXAMPLE_ROWS = [
    ["2025-04-04 10:05", "Дом 1", "ИТП-1", "S-1", "Подача", "10,5", "м3"],
    ["2025-04-04 10:35", "Дом 1", "ИТП-1", "S-1", "Подача", "4.5", "м3"],
    ["2025-04-04 10:05", "Дом 1", "ИТП-1", "R-1", "Обратка", "12", "м3"],
    ["2025-04-04 11:00", "Дом 1", "ИТП-1", "C-1", "Потребление", "2", "м3"],
    ["2025-04-04 10:05", "Дом 1", "ИТП-1", "S-1", "Подача", "99", "м3"],
    ["2025-04-05 00:00", "Дом 1", "ИТП-1", "T-1", "Т1", "160", "°C"],
    ["2025-04-04 10:10", "Дом 2", "ИТП-2", "S-2", "supply", "8", "m3"],
    ["2025-04-04 10:20", "Дом 2", "ИТП-2", "S-2", "return", "3", "m3"],
]
EXPECTED_DAILY_ROWS = [
    ("ДОМ_1", at("2025-04-04"), 15, 12, 2, 3),
    ("ДОМ_1", at("2025-04-05"), 0, 0, 0, 0),
    ("ДОМ_2", at("2025-04-04"), 11, 0, 0, 11),
]


def make_files_df(spark, contents: dict):
    rows = [
        (f"raw/{path}", at("2025-04-05"), content) for path, content in contents.items()
    ]
    return make_df(spark, schemas.DELIVERED_FILES, rows)


def make_supply_row(ts: str, value: str) -> list[str]:
    return [ts, "B", "I", "S", "supply", value, "m3"]


def get_table_versions(warehouse) -> dict:
    return {
        table.name: table.version() for table in warehouse.tables() if table.version()
    }


@pytest.fixture(scope="module")
def example(spark):
    contents = {
        "2025-04-05/example.xlsx": make_workbook(
            make_sheet_xml([HEADER, *EXAMPLE_ROWS])
        ),
        "2025-04-05/flawed.csv": make_csv(
            make_supply_row("2025-04-04", "1"), make_supply_row("2025-04-05", "")
        ),
        "2025-04-05/old.xls": b"",
    }
    return make_files_df(spark, contents)


@pytest.fixture(scope="module")
def loaded(spark, example, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    etl.run_etl(warehouse, example)
    return warehouse


def test_rerun_writes_nothing(loaded, example):
    versions_before = get_table_versions(loaded)
    assert (
        collect_rows(etl.run_etl(loaded, example).report(), "rows_inserted")
        == [(0,)] * 3
    )
    assert get_table_versions(loaded) == versions_before


def test_single_load_rerun_is_idempotent_and_ignores_unknown_load_id(loaded, example):
    for load_id in (loaded.staged.read().first().load_id, "unknown"):
        etl.run_etl(loaded, example, etl.RunOptions(load_id=load_id))
        tables = (
            loaded.registry,
            loaded.parse_outcomes,
            loaded.staged,
            loaded.reading_times,
            loaded.measurements,
        )
        assert [table.read().count() for table in tables] == [3, 3, 8, 8, 7]


def test_quality_run_reports_failed_checks_for_example_data(loaded):
    run = QualityRun(loaded, "example").check_table(loaded.staged)
    failed_checks = (
        run.results.read().filter("not success").select("check_name", "unexpected")
    )
    assert_same_rows(failed_checks, [("unique_reading", 2), ("temperature_range", 1)])
    assert_same_rows(run.samples.read().select("row_num"), [(1,), (5,), (6,)])
    assert (
        run.columns.read().filter("matches").count() == 13
        and run.results.read().count() == 10
    )
    assert run.check(loaded.staged.read(), "another load").results.read().isEmpty()
    with pytest.raises(ValueError):
        QualityRun(loaded, "../core")


def test_channel_meter_key_separates_metrics_of_same_meter(warehouse, example):
    etl.run_etl(warehouse, example, etl.RunOptions(meter_key=METER_BY_CHANNEL))
    assert warehouse.meters.read().count() == 6
    assert_same_rows(
        warehouse.daily_balance.read(),
        [*EXPECTED_DAILY_ROWS[:2], ("ДОМ_2", at("2025-04-04"), 8, 3, 0, 5)],
    )
    versions_before = get_table_versions(warehouse)
    with pytest.raises(ValueError, match="meter_key"):
        etl.run_etl(
            warehouse,
            make_files_df(
                warehouse.spark,
                {"2025-04-06/a.csv": make_csv(make_supply_row("2025-04-06", "9"))},
            ),
        )
    assert get_table_versions(warehouse) == versions_before


def test_file_corrected_after_dry_run_loads_corrected_values(spark, warehouse):
    def make_file_version(*rows):
        return make_files_df(spark, {"2025-04-05/a.csv": make_csv(*rows)})

    etl.run_etl(
        warehouse,
        make_file_version(make_supply_row("2025-04-01", "900")),
        etl.RunOptions(dry_run=True),
    )
    assert not get_table_versions(warehouse).keys() & {
        "buildings",
        "itps",
        "meters",
        "measurements",
    }
    etl.run_etl(warehouse, make_file_version(make_supply_row("2025-04-01", "9")))
    first_day_files = warehouse.daily_balance.read([date(2025, 4, 1)]).inputFiles()

    etl.run_etl(
        warehouse,
        make_file_version(
            make_supply_row("2025-04-01", "7"), make_supply_row("2025-04-02", "2")
        ),
    )
    assert_same_rows(warehouse.daily_balance.read().select("supply"), [(9,), (2,)])
    assert (
        warehouse.daily_balance.read([date(2025, 4, 1)]).inputFiles() == first_day_files
    )


def test_dry_run_does_not_affect_later_run_with_source_profile(spark, warehouse):
    contents = {
        "2025-04-05/a.csv": make_csv(make_supply_row("01.04.2025", "1")),
        "2025-04-05/mended.csv": b"when,value,unit\n2025-04-02,2,m3",
    }
    profile_options = etl.RunOptions(
        profile=SourceProfile({"when": "ts"}, day_first=True)
    )
    for options in (
        etl.RunOptions(dry_run=True),
        profile_options,
        etl.RunOptions(["parse", "load"]),
    ):
        etl.run_etl(warehouse, make_files_df(spark, contents), options)
    assert_same_rows(
        warehouse.measurements.read().select("ts"),
        [(at("2025-04-01"),), (at("2025-04-02"),)],
    )


def test_load_step_skips_load_rejected_on_reparse(spark, warehouse):
    files_df = make_files_df(
        spark, {"2025-04-05/a.csv": make_csv(make_supply_row("04.13.2025", "1"))}
    )
    staging_run = etl.run_etl(warehouse, files_df, etl.RunOptions(["ingest", "parse"]))
    report = etl.reparse(
        warehouse, files_df, staging_run.loads, SourceProfile(day_first=True)
    ).report()
    assert collect_rows(report, "status", "rows_inserted") == [("rejected", 0)]
    etl.run_etl(warehouse, options=etl.RunOptions(["load"]))
    assert (
        warehouse.staged.read().count() == 1
        and "measurements" not in get_table_versions(warehouse)
    )


def test_steps_run_in_pipeline_order_and_require_upstream_output(warehouse, example):
    etl.run_etl(warehouse, example, etl.RunOptions(["parse"]))
    assert not get_table_versions(warehouse)
    etl.run_etl(warehouse, example, etl.RunOptions(["load", "ingest"]))
    assert list(get_table_versions(warehouse)) == ["load_registry"]
    etl.run_etl(warehouse, example, etl.RunOptions(["parse"]))
    etl.run_etl(warehouse, options=etl.RunOptions(["publish", "load"]))
    assert_same_rows(warehouse.daily_balance.read(), EXPECTED_DAILY_ROWS)


def test_overlapping_backfills_do_not_double_count(spark, warehouse):
    contents = {
        f"2025-04-0{day}/a.csv": make_csv(
            make_supply_row("2025-03-01", str(day)),
            make_supply_row(f"2025-04-0{day}", "10"),
        )
        for day in (1, 2, 4)
    }
    source = FileArchive(make_files_df(spark, contents))
    etl.backfill(warehouse, source, date(2025, 4, 1), date(2025, 4, 2))
    report = etl.backfill(
        warehouse, source, date(2025, 4, 2), date(2025, 4, 4)
    ).orderBy("folder_date")
    assert collect_rows(report, "status", "rows_inserted") == [
        ("done", 0),
        ("skipped", 0),
        ("done", 1),
    ]
    assert_same_rows(
        warehouse.daily_balance.read().select("supply"), [(1,), (10,), (10,), (10,)]
    )


def test_mistyped_and_placeholder_years_do_not_fail_run(spark, warehouse):
    days = ["0001-01-01", "0225-04-14", "1582-10-10", "9999-12-31"]
    contents = {
        "2025-04-05/far.csv": make_csv(*(make_supply_row(day, "1") for day in days)),
        "2025-04-05/beyond.csv": make_csv(
            make_supply_row("0001-01-01T00:00+03:00", "1"),
            make_supply_row("9999-12-31 23:00-05:00", "1"),
        ),
    }
    report = etl.run_etl(warehouse, make_files_df(spark, contents)).report()
    assert_same_rows(report.select("bad_rows", "rows_inserted"), [(0, 4), (2, 0)])
    assert_same_rows(
        warehouse.daily_balance.read().select("day"), [(at(day),) for day in days]
    )
    publishing.publish_features(warehouse)
    assert warehouse.calendar.read().count() == 24 * len(days)


def test_daily_balance_supports_custom_time_zone(loaded):
    daily_df = daily_balance(loaded.core(), "America/New_York").select("day", "supply")
    assert_same_rows(
        daily_df, [(at("2025-04-04 04:00"), 15), (at("2025-04-04 04:00"), 11)]
    )


def test_invalid_requests_raise_before_any_write(warehouse, example):
    with pytest.raises(ValueError, match="transform"):
        etl.RunOptions(["ingest", "transform"])
    with pytest.raises(ValueError, match="after the end"):
        etl.backfill(
            warehouse, FileArchive(example), date(2025, 4, 6), date(2025, 4, 5)
        )
    with pytest.raises(ValueError, match="needs the drop folder"):
        etl.run_etl(warehouse, options=etl.RunOptions(["parse"], "some load"))
    with pytest.raises(FileNotFoundError, match=f"raw/{date.today()}"):
        etl.run_day(warehouse, FileArchive(example))
    assert not get_table_versions(warehouse)


def test_replace_staged_reports_failures_clears_listed_loads_and_propagates_downstream(
    spark, warehouse
):
    def make_readings_df(*rows):
        return make_df(spark, schemas.READINGS, rows)

    enrich_options = etl.RunOptions(["enrich"])
    staging.replace_staged(
        warehouse,
        make_readings_df(
            *(make_reading(load_id, row_num) for load_id in "abc" for row_num in (1, 2))
        ),
    )
    etl.run_etl(warehouse, options=enrich_options)
    load_ids_df = make_df(spark, "load_id string", [("a",), ("b",), ("c",)])
    staging.replace_staged(
        warehouse,
        make_readings_df(make_reading("a", 1), make_reading("b", 1, unit=None)),
        load_ids_df,
    )
    etl.run_etl(warehouse, options=enrich_options)
    for table in (warehouse.staged, warehouse.reading_times):
        assert_same_rows(
            table.read().select("load_id", "row_num"), [("a", 1), ("b", 1), ("b", 2)]
        )
    assert collect_rows(warehouse.failed_replacements.read(), "load_id", "reason") == [
        ("b", "null_unit")
    ]


def test_removed_readings_are_soft_deleted(spark, warehouse):
    initial_rows = [
        make_reading("a", 1, meter="stays"),
        make_reading("a", 2, meter="goes", value=5.0),
    ]
    staging.replace_staged(warehouse, make_df(spark, schemas.READINGS, initial_rows))
    staging.record_versions(
        warehouse,
        make_df(spark, schemas.READINGS, [make_reading("a", 9, meter="stays")]),
    )
    versions_df = warehouse.reading_versions.read().select(
        "meter_code", "value", "is_deleted"
    )
    assert_same_rows(versions_df, [("stays", 1, False), ("goes", 5, True)])


def test_each_row_is_either_accepted_or_quarantined(spark, warehouse):
    readings_df = make_df(
        spark,
        schemas.READINGS,
        [make_reading("a", 1), make_reading("b", 1), make_reading("b", 2, ts=None)],
    )
    quarantine_loads(warehouse, readings_df)
    assert collect_rows(warehouse.accepted.read(), "load_id", "quality") == [
        ("a", "ok")
    ]
    assert (
        collect_rows(warehouse.quarantine.read(), "reason")
        == [("load rejected: null_ts from row 2",)] * 2
    )
    quarantine_invalid_rows(warehouse, readings_df)
    assert_same_rows(
        warehouse.accepted.read().select("load_id", "row_num"), [("a", 1), ("b", 1)]
    )
    assert collect_rows(warehouse.quarantine.read(), "row_num", "reason") == [
        (2, "null_ts")
    ]


def test_update_districts_persists_changes_and_is_idempotent(spark, tmp_path):
    buildings_df = make_df(
        spark, schemas.BUILDINGS, [("1", "A", None), ("2", "B", "D1")]
    )
    warehouse = Warehouse(spark, str(tmp_path), {"buildings": buildings_df})
    register_df = make_df(
        spark, schemas.DISTRICT_REGISTER, [("a", "D2", None), ("b", "D3", None)]
    )
    assert_same_rows(
        update_districts(warehouse, register_df).select("action"),
        [("set",), ("changed",)],
    )
    assert (
        collect_rows(update_districts(warehouse, register_df), "action")
        == [("kept",)] * 2
    )
    assert_same_rows(
        warehouse.buildings.read().select("building_id", "district_id"),
        [("1", "D2"), ("2", "D3")],
    )
