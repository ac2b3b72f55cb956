"""Decode source files into sheet rows.

The decoders take discovered files and return *blocks*: the file identifier columns, the `header`, up
to a few thousand data `rows` and their `first_row_num`. Header processing therefore runs once per block,
and a large file is split across tasks. Every file produces at least one block, with `error` set if the
file is unreadable, so a bad file is never silently dropped and cannot fail the job.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterlake.plans.sizing import share_out, repartition_if_small
from meterlake.sources import csv_text, xlsx

FILE_COLUMNS = ("load_id", "file_path", "file_name")

# Pickle the xlsx module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def decode(files: DataFrame) -> DataFrame:
    """Decode files of any format into blocks."""
    decoded = decode_workbooks(files).unionByName(decode_csv(files))
    return decoded.unionByName(unreadable(files), allowMissingColumns=True)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into blocks, using the first row as the header."""
    contains_header = F.col("rows_before") == 0
    return _unpack_workbooks(files, whole_book=False).select(
        *FILE_COLUMNS,
        _without_trailing_nulls(F.col("top_row")).alias("header"),
        "error",
        F.when(contains_header, 1)
        .otherwise(F.col("rows_before"))
        .alias("first_row_num"),
        F.slice(
            "rows", F.when(contains_header, 2).otherwise(1), xlsx.ROWS_PER_BLOCK
        ).alias("rows"),
    )


def decode_csv(files: DataFrame) -> DataFrame:
    """Decode each CSV file into blocks, using the first record as the header."""
    text = F.col("text")
    delimiter = F.col("delimiter")
    records = F.col("records")
    error = F.when(~F.is_valid_utf8(text), "not valid UTF-8").when(
        csv_text.has_unclosed_quote(F.try_element_at(records, F.lit(-1)), delimiter),
        "unclosed quote",
    )
    header = _without_trailing_nulls(
        csv_text.split_fields(F.get(records, 0), delimiter)
    )
    block_starts = F.sequence(
        F.lit(2),
        F.greatest(F.array_size(records), F.lit(2)),
        F.lit(xlsx.ROWS_PER_BLOCK),
    )
    record_blocks = F.transform(
        block_starts, lambda start: F.slice(records, start, xlsx.ROWS_PER_BLOCK)
    )
    return (
        _filter_by_format(files, "csv")
        .withColumn("text", F.col("content").cast("string"))
        .withColumn("delimiter", csv_text.detect_delimiter(text))
        .withColumn("records", csv_text.split_records(text, delimiter))
        .withColumn("error", error)
        .withColumn("records", F.when(F.col("error").isNull(), records))
        .withColumn("header", header)
        .select(
            *FILE_COLUMNS,
            "header",
            "error",
            "delimiter",
            F.posexplode_outer(record_blocks),
        )
        .transform(share_out, "file_path", "pos")
        .select(
            *FILE_COLUMNS,
            "header",
            "error",
            (F.col("pos") * xlsx.ROWS_PER_BLOCK + 1).alias("first_row_num"),
            F.transform(
                "col", lambda record: csv_text.split_fields(record, delimiter)
            ).alias("rows"),
        )
    )


def decode_all_sheets(files: DataFrame) -> DataFrame:
    """Return the non-empty rows of all sheets in the readable workbooks, with merged cells filled in."""
    exploded = _unpack_workbooks(files, whole_book=True).select(
        *FILE_COLUMNS,
        "sheet",
        "sheet_name",
        "rows_before",
        F.posexplode("rows").alias("pos", "cells"),
    )
    sheet_row = F.col("rows_before") + F.col("pos") + 1
    return exploded.where(F.array_size("cells") > 0).select(
        *FILE_COLUMNS, "sheet", "sheet_name", sheet_row.alias("sheet_row"), "cells"
    )


def sheet_rows(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode blocks into data rows, each with a `row_num` and `cells` truncated or padded to the header width.

    With `keep_empty`, a file without data rows is kept as one row with a null `row_num`.
    """
    passthrough_columns = blocks.drop("first_row_num", "rows").columns
    explode = F.posexplode_outer if keep_empty else F.posexplode
    width = F.array_size("header")
    padded = F.concat("col", F.array_repeat(F.lit(None).cast("string"), width))
    return blocks.select(*passthrough_columns, "first_row_num", explode("rows")).select(
        *passthrough_columns,
        (F.col("first_row_num") + F.col("pos")).alias("row_num"),
        F.slice(padded, 1, width).alias("cells"),
    )


def unreadable(blocks: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with their error messages."""
    return blocks.where(F.col("error").isNotNull()).select(*FILE_COLUMNS, "error")


def _filter_by_format(files: DataFrame, extension: str) -> DataFrame:
    return repartition_if_small(
        files.where((F.col("format") == extension) & F.isnull("error")).select(
            *FILE_COLUMNS, "content"
        )
    )


def _unpack_workbooks(files: DataFrame, whole_book: bool) -> DataFrame:
    workbooks = _filter_by_format(files, "xlsx")
    schema = StructType(
        [*workbooks.drop("content").schema, *from_arrow_schema(xlsx.BLOCK_SCHEMA)]
    )
    blocks = workbooks.mapInArrow(partial(xlsx.unpack, whole_book=whole_book), schema)
    return share_out(blocks, "file_path", "sheet", "rows_before")


def _without_trailing_nulls(cells: Column) -> Column:
    non_null_positions = F.transform(
        cells, lambda cell, index: F.when(cell.isNotNull(), index + 1)
    )
    return F.slice(cells, 1, F.coalesce(F.array_max(non_null_positions), F.lit(0)))
