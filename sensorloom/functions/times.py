"""Arithmetic and ISO 8601 parsing and formatting for ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    pmod,
    regexp_extract,
    replace,
    rpad,
    timestamp_add,
    trunc,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)?"

FIXED_UNITS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}
CALENDAR_UNITS = ("week", "month", "quarter", "year")


def at(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(at(datetime(1970, 1, 1)), moment)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, at(datetime(1970, 1, 1)))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def bucket_start(moment: Column, unit: str | timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket. ``unit`` is a duration or a unit name."""
    if unit in CALENDAR_UNITS:
        return trunc(moment.cast("date"), unit).cast("timestamp_ntz")
    duration = FIXED_UNITS.get(unit, unit)
    if not isinstance(duration, timedelta):
        raise ValueError(
            f"Unknown unit {unit!r}; choose from {[*FIXED_UNITS, *CALENDAR_UNITS]}."
        )
    return from_epoch_micros(
        floor_to_multiple(epoch_micros(moment), to_micros(duration))
    )


def in_date_range(
    moment: Column, start_date: date, end_date: date | None = None
) -> Column:
    """Check whether a timestamp is in an inclusive date range, in a form that supports predicate pushdown."""
    return moment.between(
        at(datetime.combine(start_date, time.min)),
        at(datetime.combine(end_date or start_date, time.max)),
    )


def iso_text(moment: Column, separator: str = "T") -> Column:
    """``2024-01-30T18:00:00``, with six decimals only if the microseconds are not zero."""
    formatted = moment.cast("string")
    padded = when(
        formatted.contains("."), rpad(formatted, instr(formatted, ".") + 6, "0")
    ).otherwise(formatted)
    return replace(padded, lit(" "), lit(separator))


def parse_iso_time(text: Column, allow_date: bool = True) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. Any time zone suffix is ignored.

    Spark's cast alone would also accept partial values such as ``2024``. A date-only value parses as midnight.
    """
    suffix_pattern = rf"{_TIME_PATTERN}(?={_ZONE_PATTERN}\z)" + (
        r"|\z" if allow_date else ""
    )
    return regexp_extract(text, rf"\A{_DATE_PATTERN}(?:{suffix_pattern})", 0).try_cast(
        "timestamp_ntz"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO 8601 date such as ``2024-01-30``, returning null if it is invalid."""
    return regexp_extract(text, rf"\A{_DATE_PATTERN}\z", 0).try_cast("date")
