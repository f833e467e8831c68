"""Exact sums and means for measures with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def exact_sum(measure: Column, precision: int = 8) -> Column:
    """Sum ``measure`` as ``decimal(18,2)``, the widest decimal that Spark still aggregates as a 64-bit long.

    Summing in the measures' original types would overflow at about 100 billion readings. A ``precision`` above
    eight, including the two decimal places, produces a wider result type.
    """
    return F.sum(measure.cast(f"decimal({precision},2)"))


def safe_divide(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is zero."""
    return try_divide(total.cast("double"), count)


def mean(measure: Column, precision: int = 8) -> Column:
    """Return the unrounded mean. The sum is exact, so the result does not depend on row order."""
    return safe_divide(exact_sum(measure, precision), F.count(measure))


def rounded_ratio(total: Column, count: Column, sql_type: str) -> Column:
    """Return ``total / count`` rounded once, half away from zero.

    This avoids double rounding: ``avg`` first rounds to six decimal places, so a mean just below a tie can round up.
    """
    return try_divide(total, count).cast(sql_type)
