"""Tests that file-based queries match the sequential, row-by-row reference implementation."""

from collections import Counter
from datetime import date
from itertools import groupby

import pytest

from meterlake.operators.parsing import LOCAL_OFFICES_PROFILE, ROLE_KEYWORDS
from meterlake.operators.quality import NOT_NULL_COLUMNS
from meterlake.queries import files, parsing, runs, staging, streams
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.row_by_row import SequentialPipeline

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(params=["typical", "odd"])
def dataset(request):
    if request.param == "typical":
        return request.getfixturevalue("medium_data")
    request.getfixturevalue("cluster_like")
    return request.getfixturevalue("odd_data")


def decode_delivered_sheets(data_dir):
    delivered_files = (
        file
        for file in row_by_row.read(data_dir, "raw_files")
        if row_by_row.is_delivery(file["file_path"])
    )
    return {
        file["file_path"]: row_by_row.decode(file["file_path"], file["content"])
        for file in delivered_files
    }


@pytest.mark.parametrize(
    "query, extension", [(files.scan_workbooks, ".xlsx"), (files.scan_csv, ".csv")]
)
def test_file_scans_match_reference(spark, dataset, query, extension):
    expected = [
        (path, row_num, sheet[0], cells)
        for path, sheet in decode_delivered_sheets(dataset).items()
        if sheet and path.lower().endswith(extension)
        for row_num, cells in enumerate(sheet[1], 1)
    ]
    assert_same_rows(query(spark, dataset), expected)


def test_unreadable_files_match_reference(spark, dataset):
    reasons = dict(collect_rows(files.unreadable_files(spark, dataset)))
    assert reasons.keys() == {
        path
        for path, sheet in decode_delivered_sheets(dataset).items()
        if sheet is None
    }
    assert all(reasons.values())


def test_mapped_parsing_matches_reference(spark, dataset):
    expected = [
        (
            *row_key,
            *row_by_row.parse_row(
                row["file_name"], row["header"], row["cells"], LOCAL_OFFICES_PROFILE
            ),
        )
        for row in row_by_row.read(dataset, "raw_rows")
        for row_key in [(row["file_path"], row["file_name"], row["row_num"])]
    ]
    assert_same_rows(parsing.parse_mapped_readings(spark, dataset), expected)


def compute_expected_profile(sheet):
    if sheet is None:
        return None, None, None
    header, rows = sheet
    for col_index, name in enumerate(header):
        timestamps = list(
            filter(None, (row_by_row.instant(row[col_index]) for row in rows))
        )
        if timestamps and any(
            keyword in (name or "").lower() for keyword in ROLE_KEYWORDS["ts"]
        ):
            return min(timestamps), max(timestamps), len(rows)
    return None, None, len(rows)


def test_load_registration_matches_reference(spark, dataset):
    loads_df = staging.register_loads(spark, dataset)
    expected = [
        (path, path.rpartition("/")[2], *compute_expected_profile(sheet))
        for path, sheet in decode_delivered_sheets(dataset).items()
    ]
    assert_same_rows(loads_df.drop("load_id"), expected)
    assert len(set(collect_rows(loads_df, "load_id"))) == len(expected)


def test_staging_matches_reference(spark, dataset):
    staged_df = staging.stage_files(spark, dataset)
    assert_same_rows(staged_df.drop("load_id"), SequentialPipeline(dataset).staged)
    load_ids, paths = zip(*set(collect_rows(staged_df, "load_id", "file_path")))
    assert len(set(load_ids)) == len(set(paths)) == len(load_ids)


def test_full_run_matches_reference(spark, dataset):
    expected = [
        (*key, *totals)
        for key, totals in SequentialPipeline(dataset).balance(hour=0).items()
    ]
    assert_same_rows(runs.etl_full_run(spark, dataset), expected)


def test_dry_run_matches_reference(spark, odd_data):
    expected = [
        (path, *outcome)
        for path, outcome in SequentialPipeline(odd_data).outcomes.items()
    ]
    assert_same_rows(runs.etl_dry_run(spark, odd_data), expected)


def test_reparse_with_source_profile_matches_reference(spark, dataset):
    initial_run = SequentialPipeline(dataset)
    reparse_run = SequentialPipeline(dataset, profile=LOCAL_OFFICES_PROFILE)
    expected = []
    for path, (status, _, bad_rows, staged_count) in reparse_run.outcomes.items():
        timestamps = [
            ts
            for (_, ts), (source_path, _) in reparse_run.added.items()
            if source_path == path
        ]
        staged_count = (
            initial_run.outcomes[path][3] if status == "rejected" else staged_count
        )
        ts_range = min(timestamps, default=None), max(timestamps, default=None)
        expected.append(
            (
                path,
                initial_run.outcomes[path][0],
                status,
                bad_rows,
                staged_count,
                len(timestamps),
                *ts_range,
            )
        )
    assert_same_rows(runs.reparse_registered_loads(spark, dataset), expected)


def test_staged_file_validation_matches_reference(spark, dataset):
    expected = []
    for path, rows in groupby(SequentialPipeline(dataset).staged, lambda row: row[0]):
        readings = [
            (ts, meter, metric, value)
            for _, _, _, ts, _, _, meter, metric, value, _ in rows
        ]
        temperatures = [
            value for _, _, metric, value in readings if metric in ("T1", "T2")
        ]
        key_counts = Counter(reading[:3] for reading in readings).values()
        checks = {
            f"not_null_{name}": (len(readings), 0) for name in NOT_NULL_COLUMNS
        } | {
            "unique_reading": (
                len(readings),
                sum(count for count in key_counts if count > 1),
            ),
            "temperature_range": (
                len(temperatures),
                sum(not -20 <= value <= 150 for value in temperatures),
            ),
            "non_negative": (0, 0),
            "ordered_columns": (13, 0),
        }
        flagged_count = sum(not -50 <= value <= 200 for value in temperatures)
        file_summary = (
            not any(unexpected for _, unexpected in checks.values()),
            flagged_count,
        )
        expected += [
            (path, name, *counts, counts[1] == 0, *file_summary)
            for name, counts in checks.items()
        ]
    assert_same_rows(staging.validate_staged_files(spark, dataset), expected)


def test_resumed_run_matches_reference(spark, odd_data):
    assert_same_rows(
        runs.etl_resume_after_stop(spark, odd_data),
        SequentialPipeline(odd_data).meter_summary(),
    )


def test_single_day_run_matches_reference(spark, odd_data):
    reference = SequentialPipeline(
        odd_data, lambda path: path.startswith("raw/2025-04-16/")
    )
    inserted_counts = Counter(
        (reference.booking(meter)[0], ts.replace(minute=0, second=0, microsecond=0))
        for meter, ts in reference.added
    )
    hourly_balances = reference.balance()
    assert_same_rows(
        runs.etl_today(spark, odd_data),
        [
            (*key, count, *hourly_balances[key])
            for key, count in inserted_counts.items()
        ],
    )


def test_backfill_matches_reference(spark, odd_data):
    reference = SequentialPipeline(
        odd_data, lambda path: "2025-04-09" <= path.split("/")[1] <= "2025-04-14"
    )
    expected = []
    for day in (date(2025, 4, day_of_month) for day_of_month in range(9, 15)):
        outcomes = [
            outcome
            for path, outcome in reference.outcomes.items()
            if path.startswith(f"raw/{day}/")
        ]
        failed_count = sum(
            outcome[0] in ("unreadable", "rejected") for outcome in outcomes
        )
        inserted_count = sum(
            path.startswith(f"raw/{day}/") for path, _ in reference.added.values()
        )
        status = "skipped" if day.day == 11 else "done"
        expected.append(
            (
                day,
                status,
                len(outcomes),
                failed_count,
                sum(outcome[3] for outcome in outcomes),
                inserted_count,
            )
        )
    assert_same_rows(runs.backfill_range(spark, odd_data), expected)


def test_incremental_ingest_processes_files_in_arrival_order(spark, odd_data):
    reference = SequentialPipeline(odd_data, order=("modified_at", "file_path"))
    expected = [
        (*key, reference.values[key], *reference.booking(key[0]), *lineage)
        for key, lineage in reference.added.items()
    ]
    assert_same_rows(streams.incremental_ingest(spark, odd_data), expected)
