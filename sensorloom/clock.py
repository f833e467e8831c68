"""Injectable clocks. Jobs take the current time as an argument so that runs are reproducible."""

from collections.abc import Callable
from datetime import UTC, datetime

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def fixed_clock(timestamp: datetime) -> Clock:
    """Return a clock that always returns ``timestamp``."""
    return lambda: timestamp
