"""Builders for small test tables, datasets and spreadsheets. All data is synthetic."""

import os
from datetime import UTC, datetime
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake import schemas

HEADER = ["ts", "building", "itp", "meter", "metric", "value", "unit"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format whose unit contains date codes.
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;m3/h&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def at(text: str) -> datetime:
    """Parse an ISO timestamp into a naive datetime, which the tests treat as UTC."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and row tuples, treating naive datetimes as UTC."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows):
    """Build a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_dataset(data_dir: Path, **tables) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)


def append_part_file(data_dir: Path, table_name: str, rows) -> None:
    """Append a part file to a table directory to simulate a streaming source."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(schemas.DATASET_SCHEMAS[table_name], rows),
        table_dir / "_arriving",
    )
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
    )


def write_delivered_files(root: Path, files) -> None:
    """Write (path, modification time, content) tuples as files under `root`."""
    for file_path, modified_at, content in files:
        path = root / file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)


def make_reading(
    load_id, row_num, ts="2025-04-01 10:00", meter="m", value=1.0, **overrides
) -> tuple:
    """Build a parsed reading row with defaults for unspecified fields."""
    row = {"building": "B", "itp": "I", "metric": "SUPPLY", "unit": "m3", **overrides}
    codes = row["building"], row["itp"], meter, row["metric"]
    return load_id, f"{load_id}.csv", row_num, ts and at(ts), *codes, value, row["unit"]


def make_csv(*rows) -> bytes:
    """Build a semicolon-delimited CSV with `HEADER` as its header row."""
    return "\n".join(";".join(row) for row in (HEADER, *rows)).encode()


def make_sheet_xml(rows, merged=()) -> str:
    """Build a worksheet's XML body using inline strings. Cells set to None are omitted."""

    def make_cell_xml(column: int, row_num: int, text: str) -> str:
        return f'<c r="{chr(ord("A") + column)}{row_num}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    body = ""
    for row_num, row in enumerate(rows, 1):
        cells = "".join(
            make_cell_xml(column, row_num, text)
            for column, text in enumerate(row)
            if text is not None
        )
        body += f'<row r="{row_num}">{cells}</row>'
    merges = "".join(f'<mergeCell ref="{cell_range}"/>' for cell_range in merged)
    return f"<sheetData>{body}</sheetData><mergeCells>{merges}</mergeCells>"


def make_workbook(
    *sheets: str, shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build an .xlsx file. Sheets are stored and numbered in reverse, so only workbook.xml gives their order."""

    def make_relationships_xml(*targets) -> str:
        relationships = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'

    paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheet_entries = "".join(
        f'<sheet name="Sheet {index + 1}" r:id="r{index}"/>'
        for index in range(len(sheets))
    )
    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheet_entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            *(("worksheet", path) for path in paths),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for path, body in reversed(list(zip(paths, sheets))):
        parts[f"xl/{path}"] = f'<worksheet xmlns="{_SPREADSHEET_NS}">{body}</worksheet>'
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(ZipInfo(name), text, ZIP_DEFLATED)
    return buffer.getvalue()
