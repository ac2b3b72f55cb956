"""Numeric string parsing and guards against NaN and infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.text import non_empty, strip

# Differences below this are treated as floating-point noise in threshold comparisons.
TOLERANCE = 1e-9

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_MANTISSA = f"(?:{_DIGITS}(?:[.,](?:{_DIGITS})?)?|[.,]{_DIGITS})"
_NUMBER = rf"(?i)\A[+-]?(?:{_MANTISSA}(?:e[+-]?{_DIGITS})?|nan|inf|infinity)\z"
_PLAIN_DECIMAL = r"\A-?[0-9]++(?:[.,][0-9]++)?\z"


def parse_number(text: Column | str) -> Column:
    """Parse a string as a double, accepting a decimal comma or point. Return null for invalid input.

    The regex is applied first because a plain cast would also accept Java literals such as 1d and 0x1p3.
    """
    matched = F.regexp_extract(strip(text), _NUMBER, 0)
    normalized = F.regexp_replace(
        F.replace(matched, F.lit(","), F.lit(".")), "_|^[+-](?=[nN])", ""
    )
    fast_path = F.when(
        F.rlike(text, F.lit(_PLAIN_DECIMAL)), F.replace(text, F.lit(","), F.lit("."))
    )
    return fast_path.otherwise(non_empty(normalized)).try_cast("double")


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN returns false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike least and greatest alone, this preserves nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def bounded_ratio(numerator: Column, denominator: Column | str, limit: float) -> Column:
    """Return `numerator / abs(denominator)` clamped to [-limit, limit], or null if undefined or non-finite."""
    ratio = F.try_divide(numerator, F.abs(denominator))
    return F.when(
        is_finite(ratio), F.least(F.greatest(ratio, F.lit(-limit)), F.lit(limit))
    )
