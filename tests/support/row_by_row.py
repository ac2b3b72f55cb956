"""Slow, sequential reference implementation of decoding, parsing and loading. Shares no logic with the Spark jobs."""

import csv
import re
import unicodedata
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from io import BytesIO, StringIO
from itertools import groupby
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from meterlake.functions.vocabulary import METRIC_FRAGMENTS
from meterlake.operators.parsing import DEFAULT_PROFILE, MISSING_MARKERS, ROLE_KEYWORDS
from tests.support.compare import collect_records


def read(data_dir: str, table_name: str) -> list[dict]:
    """Read a dataset table as a list of dictionaries."""
    return collect_records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def is_delivery(file_path: str) -> bool:
    """Return whether the path is a spreadsheet directly under `raw/<date>/`, excluding Excel lock files."""
    try:
        root, day, name = file_path.split("/")
        is_iso_date = date.fromisoformat(day).isoformat() == day
    except ValueError:
        return False
    return (
        root == "raw"
        and is_iso_date
        and name[:2] != "~$"
        and name.rpartition(".")[2].lower() in ("xlsx", "xls", "csv")
    )


def decode(file_path: str, content: bytes) -> tuple[list, list[list]] | None:
    """Return a file's header and data rows, or None if it is unreadable."""
    reader = {"csv": _read_csv_grid, "xlsx": _read_workbook_grid}.get(
        file_path.rpartition(".")[2].lower()
    )
    if reader is None:
        return None
    try:
        header, *rows = reader(content) or [[]]
    except (BadZipFile, UnicodeDecodeError, csv.Error):
        return None
    while header and header[-1] is None:
        header.pop()
    return header, [(row + [None] * len(header))[: len(header)] for row in rows]


def _read_csv_grid(content: bytes) -> list[list]:
    text = content.decode("utf-8-sig")
    delimiter = ";" if ";" in text.lstrip("\r\n").partition("\n")[0] else ","
    records = csv.reader(StringIO(text, newline=""), delimiter=delimiter, strict=True)
    return [[field or None for field in record] for record in records if record]


def _read_workbook_grid(content: bytes) -> list[list]:
    archive = ZipFile(BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        exists = f"xl/{part}" in archive.namelist()
        return (
            parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = relationships[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    epoch_offset_days = 1462 * int(
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904")
    )
    cells = {}
    for cell in find_elements(sheet_path, "c"):
        text = get_text(cell, "t") + get_text(cell, "v")
        cell_type = cell.getAttribute("t")
        if cell_type in ("s", "b"):
            text = (shared_strings if cell_type == "s" else ["FALSE", "TRUE"])[
                int(text)
            ]
        elif text and not cell_type and cell.getAttribute("s") in ("1", "2"):
            text = str(
                datetime(1899, 12, 30)
                + timedelta(days=epoch_offset_days, seconds=round(float(text) * 86400))
            )
        if text:
            address = cell.getAttribute("r")
            cells[int(address[1:]), ord(address[0]) - ord("A")] = text
    last_row = max((row for row, _ in cells), default=0)
    return [
        [cells.get((row, column)) for column in range(26)]
        for row in range(1, last_row + 1)
    ]


def number(text: str | None) -> float | None:
    """Parse a number, accepting a decimal comma. Return None if it is invalid."""
    stripped = (text or "").strip()
    try:
        return float(stripped.replace(",", ".")) if stripped.isascii() else None
    except ValueError:
        return None


def instant(
    text: str | None, zone: str = "UTC", day_first: bool = False
) -> datetime | None:
    """Parse a date or timestamp into a naive UTC datetime. Return None if it is invalid."""
    stripped = (text or "").strip()
    iso_pattern = r"\d{8}|\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    locale_match = re.fullmatch(
        r"(\d\d?)([./])(\d\d?)\2(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?",
        stripped,
        re.ASCII,
    )
    try:
        if locale_match:
            a, b, year, *time = (
                int(part or 0) for part in locale_match.group(1, 3, 4, 5, 6, 7)
            )
            is_day_first = a > 12 or (day_first and locale_match[2] == ".")
            ts = datetime(year, *((b, a) if is_day_first else (a, b)), *time)
        elif re.fullmatch(iso_pattern, stripped, re.ASCII):
            ts = datetime.fromisoformat(stripped)
        else:
            return None
    except ValueError:
        return None
    ts = ts.replace(tzinfo=ts.tzinfo or ZoneInfo(zone))
    return (
        ts.astimezone(UTC).replace(tzinfo=None)
        if abs(ts.utcoffset()) <= timedelta(hours=18)
        else None
    )


def name_to_code(text: str | None) -> str:
    """Normalize a name to a code, preserving case. Return an empty string for a blank name."""
    normalized = unicodedata.normalize("NFKC", (text or "").strip())
    runs = groupby(
        normalized, lambda char: char == "_" or unicodedata.category(char)[0] in "LN"
    )
    return "".join("".join(run) if is_word else "_" for is_word, run in runs)


def parse_row(
    file_name: str, header: list, cells: list, profile=DEFAULT_PROFILE
) -> tuple:
    """Parse a sheet row into (ts, building, ITP, meter, metric, value, unit)."""
    labels = [name and name.strip().lower() for name in header]

    def get_first_cell(columns) -> str | None:
        cell = next((dict(enumerate(cells)).get(column) for column in columns), None)
        return None if cell in MISSING_MARKERS else cell

    fields = {}
    for role, keywords in ROLE_KEYWORDS.items():
        mapped = [
            column
            for column, label in enumerate(labels)
            if profile.headers.get(label) == role
        ]
        unmapped = [
            (column, label)
            for column, label in enumerate(labels)
            if label and label not in profile.headers
        ]
        fields[role] = get_first_cell(
            mapped
            + [
                column
                for word in keywords
                for column, label in unmapped
                if word in label
            ]
        )
        if role == "ts" and mapped:
            time = get_first_cell(
                column
                for column, label in enumerate(labels)
                if label == profile.time_header
            )
            parts = [(part or "").strip() for part in (fields[role], time)]
            fields[role] = " ".join(parts) if all(parts) else fields[role]

    hints = [
        f"BUILDING_{latin}"
        for hint, latin in (("хвс", "XVS"), ("гвс", "GVS"))
        if hint in file_name.lower()
    ]
    building = name_to_code(fields["building"]).upper() or [*hints, "UNKNOWN"][0]
    label = (fields["metric"] or "").strip().lower()
    matched_metrics = [
        name
        for name, fragments in METRIC_FRAGMENTS.items()
        if any(part in label for part in fragments)
    ]
    return (
        instant(fields["ts"], profile.zone, profile.day_first),
        building,
        name_to_code(fields["itp"]).upper() or building + "_ITP",
        name_to_code(fields["meter"]).lower()
        or file_name.replace(".xlsx", "").replace(".xls", ""),
        [*matched_metrics, "_".join(label.split()).upper() or "CONSUMPTION"][0],
        number(fields["value"]),
        fields["unit"] and fields["unit"].strip(),
    )


class SequentialPipeline:
    """Reference implementation of the full pipeline that processes a dataset's files row by row."""

    def __init__(
        self,
        data_dir: str,
        path_filter=lambda path: True,
        order=("file_path",),
        profile=DEFAULT_PROFILE,
    ):
        self.profile = profile
        buildings = {
            row["building_id"]: row["external_code"]
            for row in read(data_dir, "buildings")
        }
        itps = {row["itp_id"]: row for row in read(data_dir, "itps")}
        meters = {row["meter_id"]: row for row in read(data_dir, "meters")}
        self.building_of = {
            row["external_code"]: buildings.get(row["building_id"])
            for row in itps.values()
        }
        self.meters = {
            row["external_code"]: (
                itps.get(row["itp_id"], {}).get("external_code"),
                row["metric"],
                row["unit"],
            )
            for row in meters.values()
        }
        self.values = {
            (
                meters.get(row["meter_id"], {}).get(
                    "external_code", (row["meter_id"],)
                ),
                row["ts"],
            ): row["value"]
            for row in read(data_dir, "measurements")
        }
        self.outcomes = {}
        self.staged = []
        self.added = {}
        for file in sorted(
            read(data_dir, "raw_files"), key=lambda file: [file[name] for name in order]
        ):
            if is_delivery(file["file_path"]) and path_filter(file["file_path"]):
                self._take(
                    file["file_path"], decode(file["file_path"], file["content"])
                )

    def _take(self, path: str, sheet: tuple | None) -> None:
        if sheet is None:
            self.outcomes[path] = ("unreadable", None, None, 0)
            return
        file_name = path.rpartition("/")[2]
        rows = [
            parse_row(file_name, sheet[0], cells, self.profile) for cells in sheet[1]
        ]
        invalid_count = sum(None in row for row in rows)
        status = "rejected" if invalid_count else "staged" if rows else "empty"
        self.outcomes[path] = (
            status,
            len(rows),
            invalid_count,
            0 if invalid_count else len(rows),
        )
        for row_num, row in enumerate([] if invalid_count else rows, 1):
            ts, building, itp, meter, metric, value, unit = row
            self.staged.append((path, file_name, row_num, *row))
            self.building_of.setdefault(itp, building)
            self.meters.setdefault(meter, (itp, metric, unit or "m3"))
            if (meter, ts) not in self.values:
                self.values[meter, ts] = value
                self.added[meter, ts] = (path, row_num)

    def booking(self, meter) -> tuple:
        """Return the building and metric that a meter's readings are aggregated under."""
        itp, metric, _ = self.meters.get(meter, (None, None, None))
        return self.building_of.get(itp), metric

    def balance(self, **truncate_fields: int) -> dict[tuple, tuple]:
        """Return (supply, return, consumption, supply - return) per building and hour, or per day with `hour=0`."""
        sums = defaultdict(lambda: defaultdict(float))
        for (meter, ts), value in self.values.items():
            building, metric = self.booking(meter)
            sums[
                building,
                ts.replace(minute=0, second=0, microsecond=0, **truncate_fields),
            ][metric] += value
        return {
            key: (
                totals["SUPPLY"],
                totals["RETURN"],
                totals["CONSUMPTION"],
                totals["SUPPLY"] - totals["RETURN"],
            )
            for key, totals in sums.items()
        }

    def meter_summary(self) -> list[tuple]:
        """Return each meter's ITP, building, metric and unit, with the count, time range and sum of its readings."""
        series = defaultdict(dict)
        for (meter, ts), value in self.values.items():
            series[meter][ts] = value
        rows = []
        for meter, (itp, metric, unit) in self.meters.items():
            readings = series[meter]
            stats = (
                (min(readings), max(readings), sum(readings.values()))
                if readings
                else (None, None, None)
            )
            rows.append(
                (
                    meter,
                    itp,
                    self.building_of.get(itp),
                    metric,
                    unit,
                    len(readings),
                    *stats,
                )
            )
        return rows
