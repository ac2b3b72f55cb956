"""Extraction of readings from irregular workbooks with titles, merged cells, totals rows and multiple sheets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import parse_number
from meterlake.functions.text import contains_any
from meterlake.operators import parsing
from meterlake.operators.parsing import (
    DEFAULT_PROFILE,
    READING_COLUMNS,
    ROLE_KEYWORDS,
    SourceProfile,
    with_layout,
)
from meterlake.plans.scratch import materialize
from meterlake.plans.sizing import task_count

# Matches the start of a label in a totals row.
TOTALS_LABEL = r"(?iU)\A\s*(?:итого?|всего|(?:sub|grand )?totals?)\b"
# Forward-fill a column if it is blank in at least this fraction of a sheet's data rows.
# Below the threshold, blanks are treated as missing values rather than omitted repeats.
DITTO_SHARE = 1 / 3
# Each task sorts its sheets in memory, at a few hundred bytes per row.
ROWS_PER_TASK = 300_000

_SHEET = ["file_path", "sheet"]


def find_headers(
    sheet_rows: DataFrame, profile: SourceProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Find each sheet's header: the first row with no numeric cells and separate timestamp and value labels.

    A title may contain both keywords, but only in a single cell, even if that cell is merged across columns.
    """
    value_keywords = [
        *ROLE_KEYWORDS["value"],
        *(name for name, role in profile.headers.items() if role == "value"),
    ]
    candidates = sheet_rows.filter(
        contains_any(F.lower(F.array_join("cells", " ")), value_keywords)
    )
    has_numeric_cell = F.exists("header", lambda cell: parse_number(cell).isNotNull())
    headers = with_layout(
        candidates.withColumnRenamed("cells", "header"), profile
    ).filter((F.col("layout.ts") != F.col("layout.value")) & ~has_numeric_cell)
    return headers.groupBy(_SHEET).agg(
        F.min("sheet_row").alias("header_row"),
        F.min_by("layout", "sheet_row").alias("layout"),
    )


def classify_rows(
    sheet_rows: DataFrame, profile: SourceProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return each row's workbook position with either its parsed reading or the reason it was `skipped`.

    Timestamps, codes, metrics and units are forward-filled if a sheet only lists them when they change. Each window
    partition is one sheet, which the file format limits to about a million rows. The join and the windows share one
    shuffle, whose partition count scales with the row count to keep task size stable.
    """
    sheet_rows = materialize(sheet_rows)
    by_sheet = sheet_rows.repartition(
        task_count(sheet_rows, sheet_rows.count(), ROWS_PER_TASK), *_SHEET
    )
    headers = find_headers(by_sheet, profile).hint("shuffle_hash")
    raw_fields = parsing.extract_role_cells(
        by_sheet.join(headers, _SHEET, "left"), profile
    )
    fill_columns = [name for name in parsing.TEXT_COLUMNS if name != "value_text"]
    labels = F.array(F.get(F.array_compact("cells"), 0), *fill_columns)
    skip_reason = (
        F.when(F.isnull("header_row"), "no header on the sheet")
        .when(F.col("sheet_row") <= F.col("header_row"), "title or header")
        .when(F.exists(labels, lambda label: label.rlike(TOTALS_LABEL)), "total")
        .when(parse_number("value_text").isNull(), "no value")
    )
    sheet_window = Window.partitionBy(_SHEET).orderBy("sheet_row")
    is_data = F.isnull("skipped")
    fill_exprs = {}
    full_sheet_window = sheet_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for name in fill_columns:
        null_fraction = F.avg(F.when(is_data, F.isnull(name).cast("int"))).over(
            full_sheet_window
        )
        last_non_null = F.last(F.when(is_data, F.col(name)), ignorenulls=True).over(
            sheet_window
        )
        fill_exprs[name] = F.when(
            null_fraction >= DITTO_SHARE, last_non_null
        ).otherwise(F.col(name))
    readings = parsing.convert_texts(
        raw_fields.withColumn("skipped", skip_reason).withColumns(fill_exprs), profile
    )
    reason = F.coalesce("skipped", F.when(F.isnull("ts"), "no time")).alias("skipped")
    return readings.select(
        "file_path",
        "sheet",
        "sheet_name",
        "header_row",
        "sheet_row",
        *READING_COLUMNS,
        reason,
    )
