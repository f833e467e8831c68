"""Deterministic IDs that are stable across task retries and job reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, md5


def stable_uuid(namespace: str, *parts: Column) -> Column:
    """Return a name-based (version 3) UUID derived from ``namespace`` and ``parts``."""
    digest = md5(
        concat_ws("\x1f", lit(namespace), *(part.cast("string") for part in parts))
    )
    return concat(
        digest.substr(1, 8),
        lit("-"),
        digest.substr(9, 4),
        lit("-3"),
        digest.substr(14, 3),
        lit("-8"),
        digest.substr(18, 3),
        lit("-"),
        digest.substr(21, 12),
    )
