"""Parse CSV text into records and fields with Spark's regex functions.

Spark's CSV reader requires the same header and delimiter for all files and provides no row numbers. Delivered
files vary in both header and delimiter, and row order is the tiebreaker when deduplicating readings.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so a file of any length is matched in linear time and constant stack space.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_EMPTY_LINES = r"(?:\A\ufeff)?+(?:\r?\n)*+"


def _field_pattern(delimiter: str) -> str:
    return rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^{delimiter}\r\n]++|\r(?!\n))*+'


def _record_pattern(delimiter: str) -> str:
    return f"{_field_pattern(delimiter)}(?:{delimiter}{_field_pattern(delimiter)})*+"


def _branch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Build one branch per delimiter, so each regex is a constant and is compiled only once."""
    return F.when(delimiter == ";", build_expr(";")).otherwise(build_expr(","))


def detect_delimiter(text: Column) -> Column:
    """Return a semicolon if the first non-empty line contains one, otherwise a comma."""
    return F.when(text.rlike(rf"\A{_EMPTY_LINES}[^\n;]*+;"), ";").otherwise(",")


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text into non-empty records. A record with an unclosed quote consumes the remaining text."""

    def split_on(sep: str) -> Column:
        pattern = (
            rf"\G{_EMPTY_LINES}(?!\z)({_record_pattern(sep)}(?=\r?\n|\z)|(?s:.++))"
        )
        return F.regexp_extract_all(text, F.lit(pattern))

    return _branch_on_delimiter(delimiter, split_on)


def has_unclosed_quote(record: Column, delimiter: Column) -> Column:
    """Check whether the record ends inside a quoted field."""
    return _branch_on_delimiter(
        delimiter, lambda sep: ~record.rlike(rf"\A{_record_pattern(sep)}\z")
    )


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields, converting empty fields to null."""

    def split_on(sep: str) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(record, F.lit(sep)), F.lit(rf"\G({_field_pattern(sep)}){sep}")
        )
        return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, sep))

    return F.transform(_branch_on_delimiter(delimiter, split_on), _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )
