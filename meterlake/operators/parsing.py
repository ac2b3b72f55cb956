"""Parsing of sheet rows with unknown headers into typed, normalized readings.

Each row is parsed independently, so rows are not shuffled and one file cannot affect another.
"""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import LOCAL_ZONE
from meterlake.functions.numbers import parse_number
from meterlake.functions.text import (
    contains_any,
    entity_code,
    meter_code,
    non_blank,
    strip,
)
from meterlake.functions.timestamps import parse_timestamp
from meterlake.functions.vocabulary import METRIC_FRAGMENTS, balance_metric
from meterlake.plans.sizing import fits_broadcast, materialize_if_large

# Column roles and the header substrings used to infer them, in priority order.
ROLE_KEYWORDS = {
    "ts": ("ts", "timestamp", "time", "дата", "время", "date"),
    "building": ("building", "дом", "здание"),
    "itp": ("itp", "итп"),
    "meter": ("meter", "счетчик"),
    "metric": ("metric", "метрика", "тип", "параметр"),
    "value": ("value", "значение", "потребление", "показания"),
    "unit": ("unit", "ед", "u"),
}

# Cell values treated as null; these are the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Fallback codes for rows without a building, keyed by file name substring: cold water, then hot water.
BUILDING_BY_FILE_NAME = {"хвс": "BUILDING_XVS", "гвс": "BUILDING_GVS"}
UNNAMED_BUILDING = "UNKNOWN"

TEXT_COLUMNS = tuple(f"{role}_text" for role in ROLE_KEYWORDS)
READING_COLUMNS = (
    "ts",
    "building_code",
    "itp_code",
    "meter_code",
    "metric",
    "value",
    "unit",
)

_SEPARATOR = "\n"


@dataclass(frozen=True)
class SourceProfile:
    """Source-specific parsing settings that take precedence over inference.

    `headers` maps full headers, trimmed and lowercased, to a role, or to None to ignore the column.
    `time_header` names a time-of-day column to combine with a mapped date column. `day_first` and
    `zone` control date parsing, and `metric_rules` controls how metric labels are normalized.
    """

    headers: Mapping[str, str | None] = field(default_factory=dict)
    time_header: str | None = None
    day_first: bool = False
    zone: str = "UTC"
    metric_rules: Mapping[str, Sequence[str]] = field(
        default_factory=METRIC_FRAGMENTS.copy
    )

    def __post_init__(self):
        unknown_roles = set(self.headers.values()) - {None, *ROLE_KEYWORDS}
        if unknown_roles:
            raise ValueError(
                f"Unknown roles {sorted(unknown_roles)}; choose from {list(ROLE_KEYWORDS)}"
            )
        for header in (*self.headers, self.time_header or ""):
            if header != header.strip().lower():
                raise ValueError(
                    f"Header {header!r} would never match; write it trimmed and in lower case"
                )
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"Unknown time zone {self.zone!r}") from None

    def fingerprint(self) -> str:
        """Return a hash of all settings. It is stored with each parse to detect stale results."""
        return hashlib.sha256(json.dumps(asdict(self)).encode()).hexdigest()[:16]


DEFAULT_PROFILE = SourceProfile()

# Manually maintained sheets from the utility's offices. Overrides the headers that keyword matching gets wrong.
LOCAL_OFFICES_PROFILE = SourceProfile(
    headers={
        "date": "ts",
        "дата": "ts",
        "parameter": "metric",
        "units": "unit",
        "uom": "unit",
        "счётчик": "meter",
        "дата поверки": None,
    },
    time_header="время",
    day_first=True,
    zone=LOCAL_ZONE,
)


def parse_rows(df: DataFrame, profile: SourceProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add `source_file` and `READING_COLUMNS`, parsed from `file_name`, `cells` and `layout`."""
    return convert_texts(extract_role_cells(df, profile), profile)


def with_layout(df: DataFrame, profile: SourceProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add `layout`, a struct of 1-based positions in `header`.

    It has one field per role, null if no header matches. `date_like` lists the positions of all candidate
    date columns. `mapped_date` and `time_of_day` are the two columns of a split timestamp.
    """
    unmapped = F.col("header")
    if profile.headers:
        unmapped = F.transform(
            unmapped,
            lambda name: F.when(~_normalize_header(name).isin(*profile.headers), name),
        )
    # Concatenate the headers so that each keyword needs one substring search instead of a loop.
    single_line_headers = F.transform(
        unmapped, lambda name: F.replace(name, F.lit(_SEPARATOR), F.lit(" "))
    )
    searchable = df.withColumn(
        "headers", F.lower(F.array_join(single_line_headers, _SEPARATOR, ""))
    )
    mapped = {
        role: _find_position_by_label(
            [label for label, target in profile.headers.items() if target == role]
        )
        for role in ROLE_KEYWORDS
    }
    layout = F.struct(
        *(
            F.coalesce(mapped[role], _find_position_by_keyword(words)).alias(role)
            for role, words in ROLE_KEYWORDS.items()
        ),
        _find_header_positions(
            lambda label: contains_any(label, ROLE_KEYWORDS["ts"])
        ).alias("date_like"),
        mapped["ts"].alias("mapped_date"),
        _find_position_by_label(
            [profile.time_header] if profile.time_header else []
        ).alias("time_of_day"),
    )
    return searchable.withColumn("layout", layout).drop("headers")


def with_shared_layout(
    df: DataFrame, profile: SourceProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `layout` like `with_layout`, but resolve each distinct header once and broadcast the result.

    If the layouts are too large to broadcast, fall back to resolving per row, which is still cheaper than a shuffle.
    """
    layouts = materialize_if_large(with_layout(df.select("header").distinct(), profile))
    return (
        df.join(F.broadcast(layouts), "header", "left")
        if fits_broadcast(layouts)
        else with_layout(df, profile)
    )


def extract_role_cells(
    df: DataFrame, profile: SourceProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `TEXT_COLUMNS`, the raw cell text at each role's `layout` position. One column may serve several roles."""
    text_columns = {f"{role}_text": _get_cell(role) for role in ROLE_KEYWORDS}
    if profile.time_header:
        datetime_text = F.concat(
            non_blank(_get_cell("mapped_date")),
            F.lit(" "),
            non_blank(_get_cell("time_of_day")),
        )
        text_columns["ts_text"] = F.coalesce(datetime_text, text_columns["ts_text"])
    return df.withColumns(text_columns)


def convert_texts(df: DataFrame, profile: SourceProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add `source_file` and `READING_COLUMNS`, parsed from `file_name` and `TEXT_COLUMNS`."""
    return fill_missing_codes(with_codes(df, profile)).withColumns(
        {
            "source_file": F.col("file_name"),
            "ts": parse_timestamp("ts_text", profile.zone, profile.day_first),
            "value": parse_number("value_text"),
            "unit": strip("unit_text"),
        }
    )


def with_codes(df: DataFrame, profile: SourceProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add the normalized building, ITP and meter codes and the metric. Blank input yields null."""
    return df.withColumns(
        {
            "building_code": entity_code("building_text"),
            "itp_code": entity_code("itp_text"),
            "meter_code": meter_code("meter_text"),
            "metric": balance_metric("metric_text", profile.metric_rules),
        }
    )


def fill_missing_codes(df: DataFrame) -> DataFrame:
    """Fill null codes with defaults inferred from the file name, and null metrics with CONSUMPTION."""
    inferred = (
        F.when(F.lower("file_name").contains(keyword), code)
        for keyword, code in BUILDING_BY_FILE_NAME.items()
    )
    building = F.coalesce("building_code", *inferred, F.lit(UNNAMED_BUILDING))
    file_stem = F.replace(F.replace("file_name", F.lit(".xlsx")), F.lit(".xls"))
    return df.withColumns(
        {
            "building_code": building,
            "itp_code": F.coalesce("itp_code", F.concat(building, F.lit("_ITP"))),
            "meter_code": F.coalesce("meter_code", file_stem),
            "metric": F.coalesce("metric", F.lit("CONSUMPTION")),
        }
    )


def _normalize_header(header: Column) -> Column:
    return F.lower(strip(header))


def _find_header_positions(predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(
            "header", lambda name, i: F.when(predicate(_normalize_header(name)), i + 1)
        )
    )


def _find_position_by_label(labels: Sequence[str]) -> Column:
    return (
        F.get(_find_header_positions(lambda label: label.isin(*labels)), 0)
        if labels
        else F.lit(None).cast("int")
    )


def _find_position_by_keyword(keywords: Sequence[str]) -> Column:
    headers = F.col("headers")
    prefixes = (
        F.when(headers.contains(keyword), F.substring_index(headers, keyword, 1))
        for keyword in keywords
    )
    return F.array_size(F.split(F.coalesce(*prefixes), _SEPARATOR))


def _get_cell(layout_field: str) -> Column:
    cell = F.try_element_at("cells", F.col(f"layout.{layout_field}"))
    return F.when(~cell.isin(*MISSING_MARKERS), cell)
