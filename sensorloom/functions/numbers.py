"""Strict parsing of numeric strings.

Spark's casts are lenient (``72F`` and ``NaN`` both cast to double), so input is validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, when

from sensorloom.functions.text import WHITESPACE

_DECIMAL_PATTERN = (
    rf"\A{WHITESPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){WHITESPACE}*+\z"
)
_INTEGER_PATTERN = rf"\A{WHITESPACE}*+([+-]?\d++){WHITESPACE}*+\z"

# Magnitudes outside this range round to zero or overflow in every decimal type.
_UNDERFLOW_THRESHOLD = 1e-39
_OVERFLOW_THRESHOLD = 1e39


def is_decimal_text(text: Column) -> Column:
    """Return whether ``text`` is a decimal number, allowing an exponent and surrounding whitespace."""
    return text.rlike(_DECIMAL_PATTERN)


def is_integer_text(text: Column) -> Column:
    """Return whether ``text`` is an integer, allowing surrounding whitespace."""
    return text.rlike(_INTEGER_PATTERN)


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a decimal number."""
    return regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse ``text`` as an integer, returning null if it is malformed or overflows ``sql_type``."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(sql_type)


def parse_decimal(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as a decimal rounded half away from zero, returning null if it is malformed or overflows.

    Extreme exponents are detected using the double value, because rescaling ``1e-999999999`` would stall a task.
    """
    magnitude = F.abs(parse_double(text))
    digits = when(magnitude < _UNDERFLOW_THRESHOLD, "0").when(
        magnitude < _OVERFLOW_THRESHOLD, regexp_extract(text, _DECIMAL_PATTERN, 1)
    )
    return digits.try_cast(sql_type)


def is_finite(number: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")
