"""Queries that parse raw spreadsheet cells into readings, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions import vocabulary
from meterlake.functions.numbers import parse_number
from meterlake.functions.text import WHITE_SPACE
from meterlake.functions.timestamps import parse_timestamp
from meterlake.operators import canonical, parsing, profiling
from meterlake.plans.sizing import repartition_if_small
from meterlake.sources.datasets import read_table

_ROW = ("file_path", "row_num")
_CODES = ("building_code", "itp_code", "meter_code")
_PARSED = ("file_path", "source_file", "row_num", *parsing.READING_COLUMNS)


def _read_sheet_rows(
    spark: SparkSession,
    folder: str,
    profile: parsing.SourceProfile = parsing.DEFAULT_PROFILE,
) -> DataFrame:
    return parsing.with_shared_layout(read_table(spark, folder, "raw_rows"), profile)


def _read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_readings")


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sheet row's cells to the seven column roles by matching Russian or English header keywords."""
    return parsing.extract_role_cells(_read_sheet_rows(spark, folder)).select(
        *_ROW, *parsing.TEXT_COLUMNS
    )


def clean_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw values as numbers, accepting a decimal comma or point. Invalid input becomes null."""
    return _read_raw_readings(spark, folder).select(
        *_ROW, parse_number("value_text").alias("value")
    )


def classify_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Map raw metric labels to the metric names used in balances."""
    return _read_raw_readings(spark, folder).select(
        *_ROW, vocabulary.balance_metric("metric_text").alias("metric")
    )


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert raw building, ITP and meter names to codes, normalizing case, whitespace and punctuation."""
    return parsing.with_codes(
        repartition_if_small(_read_raw_readings(spark, folder))
    ).select(*_ROW, *_CODES)


def infer_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's codes and metric, filling missing values from the file name or a default."""
    with_codes_df = parsing.with_codes(
        repartition_if_small(_read_raw_readings(spark, folder))
    )
    return parsing.fill_missing_codes(with_codes_df).select(*_ROW, *_CODES, "metric")


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw timestamps, assuming UTC unless an offset is given. Invalid input becomes null."""
    return _read_raw_readings(spark, folder).select(
        *_ROW, parse_timestamp("ts_text").alias("ts")
    )


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse sheet rows of any layout into typed, normalized readings. No rows are dropped."""
    return parsing.parse_rows(
        repartition_if_small(_read_sheet_rows(spark, folder))
    ).select(*_PARSED)


def parse_mapped_readings(
    spark: SparkSession,
    folder: str,
    profile: parsing.SourceProfile = parsing.LOCAL_OFFICES_PROFILE,
) -> DataFrame:
    """Parse sheet rows into readings using a source profile: header mappings, day-first dates and local time."""
    return parsing.parse_rows(
        repartition_if_small(_read_sheet_rows(spark, folder, profile)), profile
    ).select(*_PARSED)


def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet's row count and the date range of its leftmost date column."""
    rows = _read_sheet_rows(spark, folder).withColumn(
        "date_cell", profiling.first_date_cell()
    )
    return profiling.profile_sheets(rows, ["file_path"])


def normalize_units(spark: SparkSession, folder: str) -> DataFrame:
    """Map raw units to their canonical names. Unknown units are only trimmed."""
    return _read_raw_readings(spark, folder).select(
        *_ROW, vocabulary.canonical_unit("unit_text").alias("unit")
    )


def canonical_metric_units(spark: SparkSession, folder: str) -> DataFrame:
    """Map each row's metric to its canonical name and fixed unit label."""
    return canonical.with_canonical_labels(_read_raw_readings(spark, folder)).select(
        *_ROW, "metric", "unit", "known"
    )


def canonical_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily totals per building and canonical metric in a common unit, excluding implausible values."""
    return canonical.daily_totals(
        repartition_if_small(_read_raw_readings(spark, folder))
    )


def vocabulary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how the two vocabularies classify each metric label, to detect temperatures summed as supply."""
    return canonical.compare_vocabularies(_read_raw_readings(spark, folder))


def _sql_list(items) -> str:
    return ", ".join(f"'{item}'" for item in items)


def _sql_trim(text: str) -> str:
    whitespace = "".join(f"\\x{{{ord(character):x}}}" for character in WHITE_SPACE)
    return f"regexp_replace({text}, '^[{whitespace}]+|[{whitespace}]+$', '', 'g')"


def sql_entity_code(name: str) -> str:
    """Build a SQL expression that normalizes a building or ITP name to its code."""
    return f"upper(replace({_sql_code(name)}, 'ß', 'ss'))"


def _sql_code(name: str) -> str:
    """Build SQL to normalize a name. DuckDB lacks NFKC, so common compatibility characters are mapped explicitly."""
    ascii_chars = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_"
    full_width = "".join(chr(ord(character) + 0xFEE0) for character in ascii_chars)
    normalized = f"nfc_normalize(translate(nullif({_sql_trim(name)}, ''), '{full_width}', '{ascii_chars}'))"
    for symbol, replacement in {
        "№": "No",
        "²": "2",
        "³": "3",
        "℃": "°C",
        "ﬁ": "fi",
        "ﬂ": "fl",
    }.items():
        normalized = f"replace({normalized}, '{symbol}', '{replacement}')"
    return rf"regexp_replace({normalized}, '[^\pL\pN_]+', '_', 'g')"


def _sql_canonical_name(key: str, aliases_by_name: dict[str, str]) -> str:
    cases = (
        f"WHEN {key} IN ({_sql_list(aliases.split())}) THEN '{name}'"
        for name, aliases in aliases_by_name.items()
    )
    return f"CASE {' '.join(cases)} END"


def _sql_cell(keywords) -> str:
    positions = (
        f"list_position([contains(lower(name), '{keyword}') FOR name IN header], true)"
        for keyword in keywords
    )
    cell = f"cells[coalesce({', '.join(positions)})]"
    return f"CASE WHEN {cell} NOT IN ({_sql_list(parsing.MISSING_MARKERS)}) THEN {cell} END"


_TS_COLUMNS = rf"""
    {_sql_trim("ts_text")} AS written,
    regexp_extract(written,
        '^(\d{{4}})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d(?:\.\d{{1,6}})?))?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['y', 'm', 'd', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS iso,
    regexp_extract(written, '^(\d\d?)([./])(\d\d?)([./])(\d{{4}})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
        ['a', 'mark', 'b', 'mark_again', 'y', 'h', 'mi', 's']) AS short,
    [coalesce(try_cast(part AS DOUBLE), 0) FOR part IN CASE
        WHEN iso['y'] <> '' THEN [iso['y'], iso['m'], iso['d'], iso['h'], iso['mi'], iso['s']]
        WHEN regexp_full_match(written, '\d{{8}}') THEN [written[1:4], written[5:6], written[7:8], '', '', '']
        WHEN short['y'] = '' OR short['mark'] <> short['mark_again'] THEN NULL
        WHEN short['a']::INT > 12 THEN [short['y'], short['b'], short['a'], short['h'], short['mi'], short['s']]
        ELSE [short['y'], short['a'], short['b'], short['h'], short['mi'], short['s']] END] AS p,
    coalesce(try_cast(iso['oh'] AS INT) * 60 + try_cast(iso['om'] AS INT), 0) AS offset_minutes,
    CASE WHEN p[1] > 0 AND p[4] < 24 AND p[5] < 60 AND p[6] < 60 AND offset_minutes <= 18 * 60 THEN
        try(make_timestamp(p[1]::INT, p[2]::INT, p[3]::INT, p[4]::INT, p[5]::INT, p[6]))::TIMESTAMPTZ
        - to_minutes(if(iso['sign'] = '-', -offset_minutes, offset_minutes)) END AS ts
"""

_METRIC_CASES = " ".join(
    f"WHEN regexp_matches(lower(label), '{'|'.join(fragments)}') THEN '{name}'"
    for name, fragments in vocabulary.METRIC_FRAGMENTS.items()
)

_CONVERTED_COLUMNS = rf"""
    file_path, row_num, file_name AS source_file, {_TS_COLUMNS},
    lower(replace({_sql_trim("value_text")}, ',', '.')) AS number,
    CASE WHEN regexp_full_match(number,
        '[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?|nan|inf|infinity)')
        THEN replace(number, '_', '')::DOUBLE END AS value,
    nullif({_sql_trim("metric_text")}, '') AS label,
    CASE {_METRIC_CASES} ELSE upper(regexp_replace(lower(label), '[\s\v\x85\pZ]+', '_', 'g')) END AS parsed_metric,
    translate(lower(label), 'ё _-.', 'е') AS label_key,
    {_sql_canonical_name("label_key", vocabulary.CANONICAL_LABELS)} AS canonical_metric,
    MAP {vocabulary.CANONICAL_UNITS}[canonical_metric] AS fixed_unit,
    {_sql_trim("unit_text")} AS unit,
    translate(lower(unit), ' ' || chr(9), '') AS unit_key,
    coalesce({_sql_canonical_name("unit_key", vocabulary.UNIT_ALIASES)}, unit, '') AS canonical_unit,
    {sql_entity_code("building_text")} AS named_building,
    {sql_entity_code("itp_text")} AS named_itp,
    lower({_sql_code("meter_text")}) AS named_meter,
    coalesce(named_building, CASE WHEN lower(file_name) LIKE '%хвс%' THEN 'BUILDING_XVS'
        WHEN lower(file_name) LIKE '%гвс%' THEN 'BUILDING_GVS' ELSE 'UNKNOWN' END) AS building_code,
    coalesce(named_itp, building_code || '_ITP') AS itp_code,
    coalesce(named_meter, replace(replace(file_name, '.xlsx', ''), '.xls', '')) AS meter_code,
    coalesce(parsed_metric, 'CONSUMPTION') AS metric
"""
_CONVERTED = f"(SELECT {_CONVERTED_COLUMNS} FROM raw_readings)"
_ROLE_CELLS = ", ".join(
    f"{_sql_cell(keywords)} AS {role}_text"
    for role, keywords in parsing.ROLE_KEYWORDS.items()
)

RESOLVE_COLUMNS_SQL = f"SELECT file_path, row_num, {_ROLE_CELLS} FROM raw_rows"

CLEAN_NUMBERS_SQL = f"SELECT file_path, row_num, value FROM {_CONVERTED}"

CLASSIFY_METRICS_SQL = (
    f"SELECT file_path, row_num, parsed_metric AS metric FROM {_CONVERTED}"
)

NORMALIZE_CODES_SQL = f"""
SELECT file_path, row_num, named_building AS building_code, named_itp AS itp_code, named_meter AS meter_code
FROM {_CONVERTED}
"""

INFER_MISSING_CODES_SQL = f"""
SELECT file_path, row_num, building_code, itp_code, meter_code, metric FROM {_CONVERTED}
"""

PARSE_TIMESTAMPS_SQL = f"SELECT file_path, row_num, ts FROM {_CONVERTED}"

PARSE_READINGS_SQL = f"""
WITH texts AS MATERIALIZED (SELECT file_path, file_name, row_num, {_ROLE_CELLS} FROM raw_rows)
SELECT {", ".join(_PARSED)} FROM (SELECT {_CONVERTED_COLUMNS} FROM texts)
"""

PROFILE_FILES_SQL = f"""
WITH candidates AS (
    SELECT file_path, place, cells[place] AS ts_text
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM raw_rows)
    WHERE regexp_matches(lower(header[place]), 'ts|time|date|дата|время')
), ranges AS (
    SELECT file_path, place::INT AS date_column, min(ts) AS detected_from, max(ts) AS detected_to
    FROM (SELECT file_path, place, {_TS_COLUMNS} FROM candidates) WHERE ts IS NOT NULL
    GROUP BY file_path, place QUALIFY place = min(place) OVER (PARTITION BY file_path)
)
SELECT * FROM (SELECT file_path, count(*) AS row_count FROM raw_rows GROUP BY ALL)
LEFT JOIN ranges USING (file_path)
"""

NORMALIZE_UNITS_SQL = (
    f"SELECT file_path, row_num, canonical_unit AS unit FROM {_CONVERTED}"
)

CANONICAL_METRIC_UNITS_SQL = f"""
SELECT file_path, row_num, coalesce(canonical_metric, label, '') AS metric,
    coalesce(fixed_unit, canonical_unit) AS unit, canonical_metric IS NOT NULL AS known
FROM {_CONVERTED}
"""

CANONICAL_DAILY_TOTALS_SQL = f"""
WITH kept AS (
    SELECT building_code, ts::DATE AS day, canonical_metric, fixed_unit,
        if(canonical_metric LIKE 'flow%' AND canonical_unit = 'л/с', value * 3.6, value) AS amount,
        CASE WHEN isfinite(amount) AND if(fixed_unit = 'C', amount BETWEEN -50 AND 200, amount >= 0)
            THEN amount END AS good
    FROM {_CONVERTED} WHERE ts IS NOT NULL AND canonical_metric IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY building_code, meter_code, canonical_metric, ts ORDER BY file_path, row_num) = 1
)
SELECT building_code, day, canonical_metric AS metric, fixed_unit AS unit, count(good) AS readings,
    count(*) - count(good) AS set_aside, sum(good) AS value_sum, avg(good) AS value_mean
FROM kept GROUP BY ALL
"""

VOCABULARY_AUDIT_SQL = f"""
SELECT label, parsed_metric, canonical_metric,
    CASE WHEN canonical_metric IS NULL THEN 'unknown'
        WHEN MAP {vocabulary.EQUIVALENT_METRICS}[parsed_metric] = canonical_metric THEN 'agree'
        ELSE 'conflict' END AS verdict,
    count(*) AS row_count, count(DISTINCT file_path) AS files
FROM {_CONVERTED} WHERE label IS NOT NULL GROUP BY ALL
"""
