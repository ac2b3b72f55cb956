"""Parse .xlsx workbooks into cell text. This is the only step that runs in Python, as Spark cannot read ZIP files."""

import gc
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from io import BytesIO
from posixpath import basename, dirname, join, normpath
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa

Row = list[str | None]

ROWS_PER_BLOCK = 2000
BLOCK_SCHEMA = pa.schema(
    {
        "sheet": pa.int32(),
        "sheet_name": pa.string(),
        "top_row": pa.list_(pa.string()),
        "rows_before": pa.int32(),
        "rows": pa.list_(pa.list_(pa.string())),
        "error": pa.string(),
    }
)

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_DIGITS = "0123456789"
_FIRST_COLUMNS = {
    letter: number for number, letter in enumerate("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1)
}
# Row limit per sheet in the .xlsx format.
_MAX_ROWS = 1_048_576
# Sheet XML up to this size is parsed all at once for speed; larger sheets are streamed to save memory.
_SMALL_SHEET_BYTES = 1 << 20


class Workbook:
    """Reader for the sheets of one workbook. Raises an error if the content is not a valid workbook."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        workbook_xml = self._xml(main_part)
        relationships = self._links(main_part)
        self.sheets = [
            (sheet.get("name"), relationships[value][1])
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        ]
        if not self.sheets:
            raise ValueError("the workbook lists no sheet")
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook_xml.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        parts = dict(relationships.values())
        self._strings = [
            _rich_text(item)
            for item in self._xml(parts.get("sharedStrings")).iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._xml(parts.get("styles")))

    def rows(self, part: str, fill_merged: bool = False) -> list[Row]:
        """Read a sheet from row 1 to its last non-empty row. `fill_merged` copies values across merged ranges."""
        grid: list[Row] = []
        row_num = 0
        for element in self._rows_and_merges(part):
            if element.tag.endswith("}row"):
                row_num = int(element.get("r", row_num + 1))
                if not 1 <= row_num <= _MAX_ROWS:
                    raise ValueError(f"bad row number {row_num}")
                if cells := self._cells(element):
                    grid.extend([] for _ in range(row_num - len(grid)))
                    grid[row_num - 1] = cells
                element.clear()
            elif fill_merged and element.tag.endswith("}mergeCell"):
                _fill_merged_range(grid, element.get("ref"))
        return grid

    def _rows_and_merges(self, part: str) -> Iterable[Element]:
        if self._archive.getinfo(part).file_size > _SMALL_SHEET_BYTES:
            return (element for _, element in iterparse(self._archive.open(part)))
        sheet = self._xml(part)
        namespace = sheet.tag[: sheet.tag.find("}") + 1]
        return [*sheet.iter(f"{namespace}row"), *sheet.iter(f"{namespace}mergeCell")]

    def _xml(self, part: str | None) -> Element:
        return fromstring(self._archive.read(part)) if part else Element("absent")

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to its type and target part."""
        folder = dirname(part)
        return {
            rel.get("Id"): (
                basename(rel.get("Type")),
                normpath(join("/", folder, rel.get("Target")))[1:],
            )
            for rel in self._xml(join(folder, "_rels", f"{basename(part)}.rels"))
        }

    def _cells(self, row: Element) -> Row:
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_tag = f"{namespace}is"
        cells: Row = []
        column = 0
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            column = (
                (_FIRST_COLUMNS.get(address.rstrip(_DIGITS)) or _column_number(address))
                if address
                else column + 1
            )
            if cell_type == "inlineStr":
                text = ""
                for item in cell.findall(inline_tag):
                    text += _rich_text(item)
            elif not (text := cell.findtext(value_tag)):
                continue
            elif cell_type == "s":
                text = self._strings[int(text)]
            elif cell_type == "b":
                text = "TRUE" if text in ("1", "true") else "FALSE"
            elif cell_type == "n" and cell.get("s", "0") in self._date_styles:
                text = _date_text(text, self._epoch)
            if text and column == len(cells) + 1:
                cells.append(text)
            elif text:
                cells.extend([None] * (column - len(cells)))
                cells[column - 1] = text
        return cells


def _date_text(serial: str, epoch: datetime) -> str:
    try:
        days = float(serial)
        # The 1900 date system includes a nonexistent 29 February 1900, so earlier dates are off by one.
        if epoch.year == 1899 and 1 <= days < 60:
            days += 1
        return (epoch + timedelta(seconds=(days * 86400 + 0.5) // 1)).isoformat(" ")
    except (OverflowError, ValueError):
        return serial


def _rich_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, skipping phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = any(
            letter in placeholders for letter in "dmyhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _column_number(address: str) -> int:
    letters = address.rstrip(_DIGITS)
    if len(letters) == 1:
        return int(letters, 36) - 9
    if len(letters) not in (2, 3):
        raise ValueError(f"bad cell address {address}")
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number


def _fill_merged_range(grid: list[Row], merged: str) -> None:
    corners = merged.split(":")
    top, bottom = (
        int(corners[end][len(corners[end].rstrip(_DIGITS)) :]) for end in (0, -1)
    )
    left, right = (_column_number(corners[end]) for end in (0, -1))
    rows = grid[top - 1 : bottom]
    if rows and len(rows[0]) >= left:
        value = rows[0][left - 1]
        for row in rows:
            row.extend([None] * (right - len(row)))
            row[left - 1 : right] = [value] * (right - left + 1)


def _read_sheets(content: bytes, whole_book: bool) -> list[tuple[str, list[Row]]]:
    # Pause cyclic GC: XML trees have no cycles, but their many nodes would trigger frequent collections.
    gc_was_enabled = gc.isenabled()
    gc.disable()
    try:
        workbook = Workbook(content)
        selected_sheets = workbook.sheets if whole_book else workbook.sheets[:1]
        return [
            (name, workbook.rows(part, fill_merged=whole_book))
            for name, part in selected_sheets
        ]
    finally:
        if gc_was_enabled:
            gc.enable()


def _read_blocks(content: bytes, whole_book: bool) -> list[dict]:
    try:
        sheets = _read_sheets(content, whole_book)
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt archives and XML raise many exception types. Record a file error instead of failing the task.
        return [{"error": f"not a valid workbook: {type(exc).__name__}: {exc}"}]
    return [
        {
            "sheet": sheet_num,
            "sheet_name": name,
            "top_row": rows[0] if rows else [],
            "rows_before": start,
            "rows": rows[start : start + ROWS_PER_BLOCK],
        }
        for sheet_num, (name, rows) in enumerate(sheets, 1)
        for start in range(0, len(rows) or 1, ROWS_PER_BLOCK)
    ]


def unpack(
    batches: Iterable[pa.RecordBatch], whole_book: bool
) -> Iterator[pa.RecordBatch]:
    """Replace the `content` column with blocks of parsed rows, at least one per file.

    With `whole_book`, read all sheets and fill merged cells. Otherwise read only the first sheet, as stored.
    """
    for batch in batches:
        metadata_batch = batch.drop_columns("content")
        schema = pa.schema([*metadata_batch.schema, *BLOCK_SCHEMA])
        buffer, row_count = [], 0
        for file_metadata, content in zip(metadata_batch.to_pylist(), batch["content"]):
            for block in _read_blocks(content.as_py(), whole_book):
                buffer.append(file_metadata | block)
                row_count += len(block.get("rows", ()))
                if row_count >= ROWS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)
