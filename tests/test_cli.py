"""End-to-end CLI tests against a drop folder on disk."""

import json
from pathlib import Path

import pytest

from meterlake.cli import main
from tests.support.builders import at, make_csv, write_delivered_files
from tests.support.compare import assert_same_rows


@pytest.fixture
def command(warehouse, tmp_path, capsys):
    for day, ts in (
        (1, "01.04.2025 12:00"),
        (3, "01.04.2025 13:00"),
        (4, "02.04.2025 01:00"),
    ):
        content = make_csv([ts, "Дом 1", "", "S-1", "Подача", f"{day},5", "м3"])
        write_delivered_files(
            tmp_path, [(f"raw/2025-04-0{day}/a.csv", at("2025-04-05"), content)]
        )
    (tmp_path / "profile.json").write_text(
        json.dumps({"day_first": True, "zone": "Europe/Moscow"})
    )

    def run_command(name, *arguments, exit_code=0):
        source_args = [
            "--drop",
            str(tmp_path),
            "--profile",
            str(tmp_path / "profile.json"),
        ]
        is_ingest = name in ("run", "today", "backfill", "watch")
        assert (
            main(
                [
                    name,
                    "--warehouse",
                    warehouse.root,
                    *(source_args if is_ingest else []),
                    *arguments,
                ]
            )
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_workflow(command, warehouse, small_data):
    assert "staged" in command("today", "--day", "2025-04-01")
    assert "skipped" in command("backfill", "2025-04-01", "2025-04-03")
    command("watch")
    assert_same_rows(
        warehouse.daily_balance.read(), [("ДОМ_1", at("2025-04-01"), 9.5, 0, 0, 9.5)]
    )
    assert "|spring|9.5" in command(
        "sql", "SELECT season, supply FROM ml_daily_by_building"
    )
    quality_output = command("quality", "--name", "nightly").replace(" ", "")
    assert (
        "unique_reading" in quality_output
        and "|ordered_columns|39|0|0|" in quality_output
    )
    assert "not_null_district_id" in command("features")
    command("run", "--channels", exit_code=2)
    command("rebuild", "--history", small_data, exit_code=2)
    export_dir = Path(command("export").strip().removeprefix("file:"))
    assert any(
        "2025-04-01,building,,ДОМ_1,,3,9.5" in part.read_text("utf-8")
        for part in export_dir.glob("*.csv")
    )
    assert command("compact").count("/core/measurements/") == 3
    command("run", "--steps", "Publish")
    command("rebuild")
    assert_same_rows(warehouse.daily_balance.read().select("supply"), [(9.5,)])


@pytest.mark.parametrize(
    "arguments",
    [
        ("run", "--steps", "ingest,bake"),
        ("today", "--day", "2025-04-02"),
        ("backfill", "2025-04-03", "2025-04-01"),
    ],
)
def test_invalid_arguments_fail_without_creating_warehouse(
    command, warehouse, arguments
):
    command(*arguments, exit_code=2)
    assert not Path(warehouse.root).exists()
