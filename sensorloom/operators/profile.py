"""Table profiling: row counts, column ranges, samples and category distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, xxhash64

from sensorloom.functions.times import iso_text
from sensorloom.operators.keyed import union_all
from sensorloom.tables import ANALYST_TABLES, TIME

MAX_SAMPLE_SIZE = 10


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count of each table, numbered in table name order."""
    counts = (
        tables[name].select(
            lit(name).alias("table_name"),
            lit(position).alias("list_no"),
            count("*").alias("row_count"),
        )
        for position, name in enumerate(sorted(tables), start=1)
    )
    return union_all(*counts)


def column_ranges(
    table_name: str, df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each column's min and max (as strings) and non-null count in a single scan.

    Only tables in ``ANALYST_TABLES`` can be profiled. Metadata and boolean columns are excluded by default.
    """
    allowed_tables = {table.name: table for table in ANALYST_TABLES}
    if table_name not in allowed_tables:
        raise ValueError(
            f"Cannot profile {table_name!r}; choose from {sorted(allowed_tables)}."
        )
    types = allowed_tables[table_name].types
    if columns is None:
        columns = [
            name
            for name, sql_type in types.items()
            if name != "metadata" and sql_type != "boolean"
        ]
    if unknown_columns := set(columns) - set(types):
        raise ValueError(f"{table_name} has no column {min(unknown_columns)!r}.")

    def to_string(value: Column, name: str) -> Column:
        return iso_text(value, " ") if types[name] == TIME else value.cast("string")

    ranges = (
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            to_string(F.min(name), name).alias("min_value"),
            to_string(F.max(name), name).alias("max_value"),
            count(name).alias("non_null_count"),
            count("*").alias("total_rows"),
        )
        for name in columns
    )
    return df.select(array(*ranges).alias("ranges")).select(inline("ranges"))


def sample_rows(df: DataFrame, key: str, size: int = 3, seed: int = 0) -> DataFrame:
    """Return a uniform sample without replacement, with ``size`` clamped between 1 and ``MAX_SAMPLE_SIZE``.

    Rows are ordered by a seeded hash of their unique ``key``, so the sample is independent of the file layout.
    """
    key_hash = xxhash64(lit(seed).cast("long"), key)
    return df.orderBy(key_hash, key).limit(max(1, min(size, MAX_SAMPLE_SIZE)))


def compute_category_distribution(
    df: DataFrame, column: str, count_name: str = "row_count"
) -> DataFrame:
    """Compute the row count and percentage of all rows for each value of ``column``, including null."""
    total = df.select(count("*")).scalar()
    counts = df.groupBy(column).agg(count("*").alias(count_name))
    return counts.withColumn("share_pct", 100 * col(count_name) / total)
