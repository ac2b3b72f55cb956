"""Test that decoding and parsing avoid redundant work, and that fast and slow paths return the same rows."""

import pyarrow as pa

from meterlake.jobs import staging
from meterlake.operators.parsing import LOCAL_OFFICES_PROFILE, parse_rows, with_layout
from meterlake.operators.profiling import first_date_cell, parsed_date_cell
from meterlake.sources import xlsx
from meterlake.sources.files import FileArchive
from tests.support.builders import at, make_df, make_sheet_xml, make_workbook
from tests.support.compare import assert_same_rows


def test_small_workbooks_are_combined_into_one_arrow_batch():
    content = make_workbook(make_sheet_xml([["date", "value"], ["2025-04-01", "1"]]))
    input_batch = pa.RecordBatch.from_pydict(
        {"file_path": [f"{n}.xlsx" for n in range(50)], "content": [content] * 50}
    )
    (output_batch,) = xlsx.unpack([input_batch], whole_book=False)
    assert output_batch["file_path"] == input_batch["file_path"]
    assert (
        output_batch["rows"].to_pylist()
        == [[["date", "value"], ["2025-04-01", "1"]]] * 50
    )


def test_in_memory_and_streaming_sheet_parsing_match(monkeypatch):
    workbook = xlsx.Workbook(
        make_workbook(make_sheet_xml([["a", None, "b"], [None, "c"]], merged=["A1:A2"]))
    )
    (_, sheet_part), expected = workbook.sheets[0], [["a", None, "b"], ["a", "c"]]
    assert workbook.rows(sheet_part, fill_merged=True) == expected
    monkeypatch.setattr(xlsx, "_SMALL_SHEET_BYTES", 0)
    assert workbook.rows(sheet_part, fill_merged=True) == expected


def test_parsed_timestamp_is_reused_only_for_first_date_cell(spark):
    sheets = [
        (["date", "value"], ["01.04.2025", "1"]),
        (["дата", "время"], ["01.04.2025", "10:30"]),
        (["дата поверки", "дата"], ["01.01.2020", "01.04.2025"]),
        (["date", "time"], ["soon", "2025-04-02"]),
        (["value"], ["1"]),
    ]
    raw_df = make_df(
        spark,
        "file_name string, header array<string>, cells array<string>",
        [("a", *row) for row in sheets],
    )
    parsed_df = parse_rows(
        with_layout(raw_df, LOCAL_OFFICES_PROFILE), LOCAL_OFFICES_PROFILE
    )
    dates_match = parsed_date_cell(LOCAL_OFFICES_PROFILE).eqNullSafe(
        first_date_cell(LOCAL_OFFICES_PROFILE)
    )
    assert_same_rows(
        parsed_df.select(dates_match.alias("agree")), [(True,)] * len(sheets)
    )


def test_parsing_without_registration_skips_date_range_detection(
    spark, warehouse, monkeypatch
):
    delivery = (
        "raw/2025-04-01/a.csv",
        at("2025-04-01"),
        b"date,value,unit\n2025-04-01,1,m3\n",
    )
    source = FileArchive(
        make_df(
            spark, "file_path string, modified_at timestamp, content binary", [delivery]
        )
    )
    original_judge_files = staging._judge_files
    date_cell_counts = []

    def judge_files_spy(parsed, work):
        date_cell_counts.append(parsed.filter("date_cell IS NOT NULL").count())
        return original_judge_files(parsed, work)

    monkeypatch.setattr(staging, "_judge_files", judge_files_spy)
    listing = staging.list_deliveries(warehouse, source)
    staging.stage_deliveries(warehouse, source, listing, parse=False)
    staging.stage_deliveries(warehouse, source, listing, register=False)
    assert date_cell_counts == [1, 0]
    assert_same_rows(
        warehouse.registry.read().select("detected_from"), [(at("2025-04-01"),)]
    )
    assert_same_rows(
        warehouse.staged.read().select("ts", "value"), [(at("2025-04-01"), 1)]
    )
