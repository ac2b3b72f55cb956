"""Time bucketing and calendar attributes for timestamps.

Spark's date_trunc, hour and to_date depend on the session time zone. These functions use epoch
arithmetic instead, so a job produces the same buckets on every cluster.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# The utility's local time zone and its daytime hours (end exclusive).
LOCAL_ZONE = "Europe/Moscow"
DAYTIME = (7, 22)

# Three months each, starting with December.
SEASONS = ("winter", "spring", "summer", "autumn")


def _epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def _floored_micros(ts: Column | str, period_micros: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(period_micros))


def periods_since_epoch(ts: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` between the Unix epoch and the timestamp."""
    return F.call_function(
        "div", _floored_micros(ts, period_micros), F.lit(period_micros)
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floored_micros(ts, HOUR))


def day_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.timestamp_micros(_floored_micros(ts, DAY))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(ts, DAY).cast("int"))


def midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * DAY)


def within_days(ts: Column | str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. Supports Parquet predicate pushdown."""
    start, end = (
        F.timestamp_micros(F.lit(days * DAY))
        for days in (_epoch_day(first_day), _epoch_day(last_day) + 1)
    )
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return (ts_col >= start) & (ts_col < end)


def null_if_out_of_range(ts: Column | str) -> Column:
    """Return the timestamp if its year is between 1 and 9999, otherwise null.

    Each offset overflows a 64-bit integer as soon as the timestamp passes the corresponding bound. Unlike two
    comparisons, this evaluates an expensive input expression only once.
    """
    upper_offset = 2**63 - (_epoch_day(date.max) + 1) * DAY
    lower_offset = 2**63 + _epoch_day(date.min) * DAY
    upper_checked_micros = (
        F.try_add(F.unix_micros(ts), F.lit(upper_offset)) - upper_offset
    )
    return F.timestamp_micros(
        F.try_subtract(upper_checked_micros, F.lit(lower_offset)) + lower_offset
    )


def is_on_days(ts: Column | str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC dates."""
    if not days:
        return F.lit(False)
    return within_days(ts, min(days), max(days)) & periods_since_epoch(ts, DAY).isin(
        *map(_epoch_day, days)
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(periods_since_epoch(ts, HOUR), F.lit(24)).cast("int")


def to_local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Shift a timestamp so that this module's UTC functions return wall-clock values in `zone`."""
    return F.from_utc_timestamp(ts, zone)


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def day_or_night(ts: Column | str, daytime: tuple[int, int] = DAYTIME) -> Column:
    """Return 'day' within the daytime hours, otherwise 'night'."""
    start_hour, end_hour = daytime
    return F.when(utc_hour(ts).between(start_hour, end_hour - 1), "day").otherwise(
        "night"
    )


def season(day: Column | str) -> Column:
    """Return the meteorological season of a date."""
    return F.get(F.lit(list(SEASONS)), (F.month(day) % 12 / 3).cast("int"))
