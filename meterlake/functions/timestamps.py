"""Timestamp parsing for mixed-format date and time strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.clock import null_if_out_of_range
from meterlake.functions.text import strip

_YEAR = r"(?!0000)\d{4}"
_ISO = rf"{_YEAR}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?(?:Z|[+-]\d\d:\d\d)?)?"
_COMPACT = rf"{_YEAR}\d{{4}}"
_DOTTED_OR_SLASHED = rf"\d\d?([./])\d\d?\1{_YEAR}(?: \d\d?:\d\d(?::\d\d)?)?"
_ACCEPTED = rf"\A(?:{_ISO}|{_COMPACT}|{_DOTTED_OR_SLASHED})\z"
_COMPLETE_LOCAL = rf"\A{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z"
_COMPLETE = (
    rf"\A{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)\z"
)
_LOCAL_TO_THE_MINUTE = rf"\A{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d\z"
_ABOVE_TWELVE = r"1[3-9]|[2-9]\d"


def parse_timestamp(
    text: Column | str, zone: str = "UTC", day_first: bool = False
) -> Column:
    """Parse an ISO, yyyyMMdd, a.b.yyyy or a/b/yyyy string as a timestamp. Return null for anything else.

    In the last two formats the month comes first unless the first number exceeds 12. With `day_first`,
    dotted dates always start with the day. Times without an offset are interpreted in `zone`.
    """
    text = F.col(text) if isinstance(text, str) else text
    day_first_pattern = rf"{_ABOVE_TWELVE}|\d+\." if day_first else _ABOVE_TWELVE
    zone_suffix = "Z" if zone == "UTC" else f" {zone}"
    # Normalize step by step to 'y-m-d h:m:s zone', the only format whose cast depends on neither
    # the session time zone nor the current date. The cast itself rejects invalid values.
    rewrites = (
        (r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"),
        (rf"\A(?={day_first_pattern})(\d+)[./](\d+)[./](\d+)", "$3-$2-$1"),
        (r"\A(\d+)[./](\d+)[./](\d+)", "$3-$1-$2"),
        (r"\A[\d-]++\z", "$0 00:00"),
        (r"\A[\d-]++[T ]\d+:\d\d(?!:)", "$0:00"),
        (r"\A[\d-]++[T ][\d:.]++\z", f"$0{zone_suffix}"),
    )
    rewritten = strip(text)
    for pattern, replacement in rewrites:
        rewritten = F.regexp_replace(rewritten, pattern, replacement)
    # Fast path: workbook date cells and most exports need at most seconds and a zone added, so skip the rewrites.
    normalized = (
        F.when(
            F.rlike(text, F.lit(_COMPLETE_LOCAL)), F.concat(text, F.lit(zone_suffix))
        )
        .when(F.rlike(text, F.lit(_COMPLETE)), text)
        .when(
            F.rlike(text, F.lit(_LOCAL_TO_THE_MINUTE)),
            F.concat(text, F.lit(f":00{zone_suffix}")),
        )
        .when(strip(text).rlike(_ACCEPTED), rewritten)
    )
    # A UTC offset can shift a placeholder such as 0001-01-01 outside the supported date range.
    return null_if_out_of_range(normalized.try_cast("timestamp_ltz"))
