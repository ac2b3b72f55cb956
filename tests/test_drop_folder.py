"""Tests that drop folder ingestion reads only new or modified files and reports every spreadsheet. Files are synthetic."""

import os

import pytest

from meterlake.jobs import etl
from meterlake.operators.parsing import SourceProfile
from meterlake.sources.files import DropFolder
from tests.support.builders import at, make_csv, write_delivered_files
from tests.support.compare import assert_same_rows, collect_rows

STAGING_OPTIONS = etl.RunOptions(["ingest", "parse"])
BULK = 5_000_000


def delivery(
    name: str, value: str = "1", modified_at: str = "2025-04-05", padding: int = 0
) -> tuple:
    content = (
        make_csv(["01.04.2025", "B", "I", name, "supply", value, "m3"])
        + b"\n" * padding
    )
    return f"raw/2025-04-05/{name}", at(modified_at), content


@pytest.fixture
def bytes_read(spark):
    """Return a function that reports how many bytes Spark has read from local files since its previous call."""
    totals = [0]

    def get_bytes_since_last_call() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        totals.append(statistics.get("file").getLong("bytesRead"))
        return totals[-1] - totals[-2]

    return get_bytes_since_last_call


def test_reports_every_spreadsheet_and_skips_unchanged_files(
    spark, warehouse, tmp_path, bytes_read
):
    names = ["_b.csv", ".c.csv", "huge.xlsx", "backup.zip", "zero.xlsx", "zero.csv"]
    write_delivered_files(
        tmp_path,
        [delivery("a.csv"), delivery("bulky.csv", padding=BULK), *map(delivery, names)],
    )
    for name, size in {
        "huge.xlsx": 3 << 30,
        "backup.zip": 3 << 30,
        "zero.xlsx": 0,
        "zero.csv": 0,
    }.items():
        os.truncate(tmp_path / "raw/2025-04-05" / name, size)
    folder = DropFolder(spark, str(tmp_path))
    report = etl.run_etl(warehouse, folder, STAGING_OPTIONS).report()
    assert_same_rows(
        report.selectExpr(
            "substring_index(file_path, '/', -1)", "status", "left(reason, 11)"
        ),
        [
            ("a.csv", "staged", None),
            ("bulky.csv", "staged", None),
            ("_b.csv", "unreadable", "its name be"),
            (".c.csv", "unreadable", "its name be"),
            ("huge.xlsx", "unreadable", "larger than"),
            ("zero.xlsx", "unreadable", "not a valid"),
            ("zero.csv", "empty", None),
        ],
    )
    assert bytes_read() > BULK

    write_delivered_files(
        tmp_path,
        [
            delivery("a.csv", "2", "2025-04-06"),
            delivery("new.csv", modified_at="2020-01-01"),
        ],
    )
    etl.run_etl(warehouse, folder, STAGING_OPTIONS)
    assert bytes_read() < BULK / 2
    assert_same_rows(
        warehouse.registry.appended_since(1).select("file_name"),
        [("a.csv",), ("new.csv",)],
    )


def test_touched_file_is_reread_once_without_duplicate_load(
    spark, warehouse, tmp_path, bytes_read
):
    folder = DropFolder(spark, str(tmp_path))
    was_read = []
    for modified_at in ("2025-04-05", "2025-04-06", "2025-04-06"):
        write_delivered_files(
            tmp_path, [delivery("bulky.csv", modified_at=modified_at, padding=BULK)]
        )
        bytes_read()
        run = etl.run_etl(warehouse, folder, etl.RunOptions(["ingest"]))
        was_read.append(bytes_read() > BULK / 2)
    assert was_read == [True, True, False]
    assert (
        run.loads.count()
        == warehouse.registry.read().count()
        == warehouse.touched_files.read().count()
        == 1
    )


def test_reparse_reads_only_files_of_requested_loads(
    spark, warehouse, tmp_path, bytes_read
):
    write_delivered_files(
        tmp_path,
        [delivery("a.csv"), delivery("bulky.csv", padding=BULK), delivery("gone.csv")],
    )
    folder = DropFolder(spark, str(tmp_path))
    etl.run_etl(warehouse, folder, STAGING_OPTIONS)
    load_ids = dict(collect_rows(warehouse.registry.read(), "file_name", "load_id"))
    (tmp_path / "raw/2025-04-05/gone.csv").unlink()
    bytes_read()
    run = etl.reparse(
        warehouse,
        folder,
        [load_ids["a.csv"], load_ids["gone.csv"], "unheard of"],
        SourceProfile(day_first=True),
    )
    assert bytes_read() < BULK / 2
    outcomes = run.report().select("status", "reason", "rows_inserted")
    assert_same_rows(
        outcomes, [("staged", None, 1), ("unreadable", "the file is missing", 0)]
    )
    assert collect_rows(run.unknown_loads()) == [("unheard of",)]
    assert warehouse.registry.read().count() == warehouse.staged.read().count() == 3
    assert collect_rows(
        spark.newSession().table("ml_daily_by_building"), "ts", "season"
    ) == [(at("2025-04-01"), "spring")]
