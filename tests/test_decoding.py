"""Tests for file discovery and decoding. The corrupt files used here are synthetic."""

import csv
from datetime import date
from io import StringIO
from random import Random

import pytest

from meterlake import schemas
from meterlake.jobs.staging import recover_readings, quarantine_unreadable_files
from meterlake.operators.parsing import SourceProfile, with_shared_layout
from meterlake.queries.files import scan_irregular_sheets
from meterlake.sources import sheets, xlsx
from meterlake.sources.files import DropFolder, discover, match_patterns
from tests.support import row_by_row
from tests.support.builders import (
    at,
    write_delivered_files,
    make_df,
    make_sheet_xml,
    make_workbook,
)
from tests.support.compare import assert_same_rows, collect_rows


def discover_test_files(spark, contents: dict):
    rows = [
        (f"raw/2025-04-01/{name}", at("2025-04-01"), content)
        for name, content in contents.items()
    ]
    return discover(make_df(spark, schemas.DELIVERED_FILES, rows))


def decode_test_files(spark, contents: dict) -> dict:
    """Map each file name to its header followed by its rows, asserting that row numbers are consecutive from 1."""
    rows_df = sheets.sheet_rows(sheets.decode(discover_test_files(spark, contents)))
    rows_by_file = {}
    for name, row_num, header, cells in collect_rows(
        rows_df.orderBy("row_num"), "file_name", "row_num", "header", "cells"
    ):
        assert row_num == len(rows_by_file.setdefault(name, [header]))
        rows_by_file[name].append(cells)
    return rows_by_file


def test_decodes_csv_dialects(spark):
    csv_texts = {
        "mark.csv": "\ufeff\r\n\na;b,c;;\r\n1;2;3\r\n\r\n;\n4",
        "quoted.csv": '\ufeff"a",b\n"x,""y""\r\n\nz",""\n 5" pipe ,"tail"s\n"""",a\rb\n',
        "late semicolon.csv": "a,b\n1;2,3\n",
        "no header.csv": ",,\n1,2\n",
    }
    assert decode_test_files(
        spark, {name: text.encode() for name, text in csv_texts.items()}
    ) == {
        "mark.csv": [["a", "b,c"], ["1", "2"], [None, None], ["4", None]],
        "quoted.csv": [
            ["a", "b"],
            ['x,"y"\r\n\nz', None],
            [' 5" pipe ', "tails"],
            ['"', "a\rb"],
        ],
        "late semicolon.csv": [["a", "b"], ["1;2", "3"]],
        "no header.csv": [[], []],
    }


def test_python_csv_writer_output_round_trips(spark):
    rng, expected, contents = Random(1), {}, {}
    alphabet = 'aя,;"\n \U0001f600'
    for index in range(40):
        rows = [
            ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in "abc"]
            for _ in range(20)
        ]
        buffer = StringIO()
        writer = csv.writer(
            buffer,
            delimiter=rng.choice(",;"),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writerows([list("abc"), *rows])
        contents[f"{index}.csv"] = buffer.getvalue().encode()
        expected[f"{index}.csv"] = [
            list("abc"),
            *([field or None for field in row] for row in rows),
        ]
    assert decode_test_files(spark, contents) == expected


@pytest.mark.parametrize("length", [xlsx.ROWS_PER_BLOCK, 2 * xlsx.ROWS_PER_BLOCK + 1])
def test_long_files_and_fields_are_not_truncated(spark, length):
    rows = [["n"], ['"' * 20_000], *([str(number)] for number in range(length - 1))]
    buffer = StringIO()
    csv.writer(buffer).writerows(rows)
    contents = {
        "a.csv": buffer.getvalue().encode(),
        "a.xlsx": make_workbook(make_sheet_xml(rows)),
    }
    assert decode_test_files(spark, contents) == dict.fromkeys(contents, rows)


def test_decodes_workbook_cell_types(spark):
    cell_cases = {
        '<c t="s"><v>1</v></c>': " rich text",
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>': "a\rb_x000D_",
        '<c t="inlineStr"><is><t></t></is></c>': None,
        '<c s="1"><v>45748.4375058</v></c>': "2025-04-01 10:30:01",
        '<c s="2"><v>45748.9999999</v></c>': "2025-04-02 00:00:00",
        '<c s="1"><v>59</v></c>': "1900-02-28 00:00:00",
        '<c s="1"><v>1E+20</v></c>': "1E+20",
        '<c s="1"/>': None,
        '<c s="3"><v>1.50</v></c>': "1.50",
        '<c t="b"><v>0</v></c>': "FALSE",
        '<c t="e"><f>NA()</f><v>#N/A</v></c>': "#N/A",
        '<c t="str" s="1"><f>A1</f><v>7</v></c>': "7",
    }
    rows_xml = "".join(
        f"<row>{cell}</row>" for cell in ('<c t="s"><v>0</v></c>', *cell_cases, "<c/>")
    )
    shared_strings = "<si><t>name</t></si><si><r><t> rich</t></r><r><rPr/><t> text</t></r><rPh><t>hint</t></rPh></si>"
    content = make_workbook(
        f"<sheetData>{rows_xml}</sheetData>", shared_strings=shared_strings
    )
    assert decode_test_files(spark, {"a.xlsx": content}) == {
        "a.xlsx": [["name"], *([text] for text in cell_cases.values())]
    }


def test_decodes_sparse_sheets_and_1904_dates(spark):
    sparse_sheet = make_sheet_xml(
        [[None, "b"], ["1"], [], [None, None, "beyond the header"], []]
    )
    date_sheet = '<sheetData><row><c><v>1</v></c></row><row r="3"><c s="1"><v>0.5</v></c></row></sheetData>'
    contents = {
        "gaps.xlsx": make_workbook(sparse_sheet, make_sheet_xml([["other"], ["x"]])),
        "mac.xlsx": make_workbook(date_sheet, date1904=True),
    }
    assert decode_test_files(spark, contents) == {
        "gaps.xlsx": [[None, "b"], ["1", None], [None, None], [None, None]],
        "mac.xlsx": [["1"], [None], ["1904-01-01 12:00:00"]],
    }


def test_unreadable_files_are_quarantined_and_yield_no_rows(spark, warehouse):
    valid_sheet = make_sheet_xml([["a"], ["1"]])
    corrupt_files = {
        "open quote.csv": b'a,b\n1,2\n3,"x""\n4,5\n',
        "open header.csv": b'"a;b\n1;2\n',
        "latin.csv": b"a,b\n1,\xe9\n",
        "cut.xlsx": make_workbook(valid_sheet)[:-40],
        "broken late.xlsx": make_workbook(valid_sheet + "<unclosed>"),
        "endless.xlsx": make_workbook(
            valid_sheet.replace('<row r="2"', '<row r="99999999999"')
        ),
        "no sheets.xlsx": make_workbook(),
        "nothing.xlsx": b"",
        "renamed.xls": make_workbook(valid_sheet),
    }
    readable_files = {
        "empty.csv": b"",
        "blank.csv": b"\n\r\n",
        "blank.xlsx": make_workbook(""),
        "sound.xlsx": make_workbook(valid_sheet),
    }
    rows_df = quarantine_unreadable_files(
        warehouse,
        sheets.decode(discover_test_files(spark, corrupt_files | readable_files)),
    )
    assert collect_rows(rows_df, "file_name") == [("sound.xlsx",)]
    quarantined_paths = collect_rows(warehouse.unreadable_files.read(), "file_path")
    assert sorted(quarantined_paths) == sorted(
        (f"raw/2025-04-01/{name}",) for name in corrupt_files
    )


def test_random_workbook_corruption_does_not_fail_job(spark):
    rng = Random(8)
    sheet_xml = make_sheet_xml([["a", "b"], ["1", "2"]], merged=["A1:A2"])
    contents = {}
    for index in range(300):
        archive_bytes = bytearray(make_workbook(sheet_xml))
        xml_chars = list(sheet_xml)
        archive_bytes[rng.randrange(len(archive_bytes))] = rng.randrange(256)
        xml_chars[rng.randrange(len(xml_chars))] = rng.choice('09-Z:"<')
        contents |= {
            f"archive {index}.xlsx": bytes(archive_bytes),
            f"text {index}.xlsx": make_workbook("".join(xml_chars)),
        }
    files_df = discover_test_files(spark, contents)
    assert {
        name for (name,) in collect_rows(sheets.decode(files_df), "file_name")
    } == contents.keys()
    assert (
        0
        < sheets.decode_all_sheets(files_df).select("file_name").distinct().count()
        < len(contents)
    )


@pytest.mark.parametrize(
    "undated, expected", [(False, ["a.csv"]), (True, ["a.csv", "b.XLS"])]
)
def test_discover_optionally_includes_top_level_files(spark, undated, expected):
    paths = [
        "raw/2025-04-01/a.csv",
        "raw/b.XLS",
        "raw/~$b.xls",
        "raw/misc/c.csv",
        "d.csv",
    ]
    files_df = make_df(
        spark,
        schemas.DELIVERED_FILES,
        [(path, at("2025-04-01"), b"x") for path in paths],
    )
    assert_same_rows(
        discover(files_df, undated).select("file_name"), [(name,) for name in expected]
    )


def test_recovers_readings_from_irregular_workbook(spark, warehouse):
    header = ["Дата", "Дом", "Счетчик", "Значение", "Ед."]
    report_rows = [
        ["Показания на дату: дата и значение"],
        [],
        header,
        ["2025-04-01", "Дом 1", "A", "1,5", "м3"],
        ["2025-04-02", None, "A", "2", "м3"],
        ["2025-04-02", "Итого по дому", None, "3,5", "м3"],
        header,
        ["2025-04-03", "Дом 2", "B", "4", "м3"],
        ["Всего", None, None, "7,5"],
    ]
    content = make_workbook(
        make_sheet_xml([["Дата"], ["2025-04-09"]]),
        make_sheet_xml(report_rows, merged=["A1:E1", "B4:B5"]),
    )
    readings_df = recover_readings(
        warehouse,
        sheets.decode_all_sheets(discover_test_files(spark, {"report.xlsx": content})),
    )
    assert_same_rows(
        readings_df.select(
            "sheet_name", "header_row", "sheet_row", "ts", "building_code", "value"
        ),
        [
            ("Sheet 2", 3, 4, at("2025-04-01"), "ДОМ_1", 1.5),
            ("Sheet 2", 3, 5, at("2025-04-02"), "ДОМ_1", 2),
            ("Sheet 2", 3, 8, at("2025-04-03"), "ДОМ_2", 4),
        ],
    )
    expected_skipped = [
        (1, "no header on the sheet", 2),
        (2, "title or header", 2),
        (2, "total", 2),
        (2, "no value", 1),
    ]
    assert_same_rows(
        warehouse.skipped_rows.read().select("sheet", "reason", "row_count"),
        expected_skipped,
    )


def test_forward_fills_omitted_repeats_but_not_gaps_or_subtotals(spark, warehouse):
    rows = [
        [None, "date", "building", "metric", "value"],
        [None, "2025-04-01", "A", "supply", "1"],
        [None, None, "A", "return", "2"],
        [None, "2025-04-09", "A", "Total", "3"],
        [None, None, None, "t1", "4"],
        [None, "2025-04-02", "A", "supply", "5"],
    ]
    content = make_workbook(make_sheet_xml(rows))
    readings_df = recover_readings(
        warehouse,
        sheets.decode_all_sheets(discover_test_files(spark, {"print.xlsx": content})),
    )
    expected = [(1, "A", 1), (1, "A", 2), (1, "UNKNOWN", 4), (2, "A", 5)]
    assert_same_rows(
        readings_df.selectExpr("day(ts)", "building_code", "value"), expected
    )


def test_irregular_scan_keeps_regular_readings_and_recovers_rejected_workbooks(
    spark, scalable_plans, medium_data
):
    reference = row_by_row.SequentialPipeline(medium_data)
    recovered_rows = set(
        collect_rows(
            scan_irregular_sheets(spark, medium_data).drop(
                "sheet", "sheet_name", "header_row"
            )
        )
    )
    regular_rows = {
        (path, row_num + 1, *row)
        for path, _, row_num, *row in reference.staged
        if path.lower().endswith(".xlsx")
    }
    assert regular_rows < recovered_rows
    status_by_path = {
        file["file_path"]: "printed"
        for file in row_by_row.read(medium_data, "irregular_files")
    }
    status_by_path |= {
        path: status for path, (status, *_) in reference.outcomes.items()
    }
    assert {status_by_path[row[0]] for row in recovered_rows - regular_rows} == {
        "rejected",
        "printed",
    }


def test_drop_folder_reads_files_and_reports_errors_for_hidden_files(
    spark, odd_data, tmp_path
):
    all_files = [
        tuple(file.values()) for file in row_by_row.read(odd_data, "raw_files")
    ]
    extra_files = {"_draft.XLSX": b"a", "пустой [1] 5%+.csv": b""}
    all_files += [
        (f"raw/2025-04-16/{name}", at("2025-04-16"), content)
        for name, content in extra_files.items()
    ]
    write_delivered_files(tmp_path / "drop box", all_files)
    hidden_paths = ["raw/2025-04-14/.hidden.csv", "raw/2025-04-16/_draft.XLSX"]
    expected = [
        (path, mtime, None if path in hidden_paths else content, path in hidden_paths)
        for path, mtime, content in all_files
    ]
    (tmp_path / "drop box/raw/2025-04-15").mkdir()
    folder = DropFolder(spark, str(tmp_path / "drop box"))
    days = [date(2025, 4, 11), date(2025, 4, 15), date(2025, 4, 16)]
    assert folder.existing_days(days) == days[1:]
    for source, prefix in ((folder, "raw/"), (folder.on_days(days), "raw/2025-04-16/")):
        actual_df = source.files().selectExpr(
            "file_path", "modified_at", "content", "error IS NOT NULL"
        )
        assert_same_rows(
            actual_df, [file for file in expected if file[0].startswith(prefix)]
        )
    assert DropFolder(spark, str(tmp_path / "nowhere")).files().isEmpty()


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "per row"])
def test_shared_layout_keeps_null_header_rows_with_or_without_broadcast(
    spark, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    headers_df = make_df(spark, "header array<string>", [(["x", "value"],), (None,)])
    assert_same_rows(
        with_shared_layout(headers_df).select("layout.value"), [(2,), (None,)]
    )


@pytest.mark.parametrize(
    "patterns, expected",
    [
        ([" a* ", "*.csv", ""], ["a.txt", "ab.csv", "b.csv"]),
        (["?.[ct]??"], ["a.txt", "b.csv"]),
        ([" "], []),
    ],
)
def test_matches_file_names_against_glob_patterns(spark, patterns, expected):
    names = ["a.txt", "ab.csv", "b.csv", "c.CSV", ".csv", "d.csv\n"]
    files_df = make_df(spark, "file_path string", [(name,) for name in names])
    assert_same_rows(
        match_patterns(files_df, patterns),
        [(name, "", position) for position, name in enumerate(expected, 1)],
    )


@pytest.mark.parametrize(
    "mistake, message",
    [
        ({"headers": {"адрес": "street"}}, "Unknown roles"),
        ({"zone": "Mars/Olympus"}, "Unknown time zone"),
        ({"headers": {"Счётчик": "meter"}}, "lower case"),
    ],
)
def test_source_profile_rejects_invalid_config(mistake, message):
    with pytest.raises(ValueError, match=message):
        SourceProfile(**mistake)
