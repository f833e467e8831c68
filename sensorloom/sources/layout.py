"""Partitioning of stored tables, either by day or by a hash bucket of the key."""

from collections.abc import Container, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from sensorloom.tables import Table

# The catch-all partition. It may hold any row, so it is read along with every other partition.
DEFAULT_PARTITION = "other"
NUM_BUCKETS = 16
MAX_SPARSE_DAYS = 32
DENSE_DAY_MIN_ROWS = 1000
FILES_PER_TASK = 2

PartitionFilter = Container[str] | None


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, with no upper bound if ``last`` is ``None``."""

    first: date
    last: date | None = None

    def __contains__(self, day: str) -> bool:
        return self.first.isoformat() <= day and (
            self.last is None or day <= self.last.isoformat()
        )


def partition_expr(table: Table) -> Column:
    """Return a row's partition value: its bucket, its ISO date, or ``DEFAULT_PARTITION`` if it has no valid date."""
    if table.bucketed_by is not None:
        return pmod(xxhash64(table.bucketed_by), lit(NUM_BUCKETS)).cast("string")
    day = col(table.dated_by).cast("date")
    return when(year(day).between(1, 9999), day.cast("string")).otherwise(
        DEFAULT_PARTITION
    )


def count_rows_per_partition(df: DataFrame, table: Table) -> dict[str, int]:
    """Count the rows of ``df`` per partition of ``table``. The number of valid dates bounds the result size."""
    return dict(df.groupBy(partition_expr(table)).count().collect())


def profile_partitions(df: DataFrame, table: Table) -> tuple[dict[str, int], bool]:
    """Return row counts per partition, and whether writing without a shuffle would create many small files."""
    assignments_df = df.select(
        partition_expr(table).alias("part"), spark_partition_id().alias("task")
    )
    agg_exprs = (
        F.sum("count").alias("size"),
        count("*").alias("files"),
        F.max("task").alias("last_task"),
    )
    stats = (
        assignments_df.groupBy("part", "task")
        .count()
        .groupBy("part")
        .agg(*agg_exprs)
        .collect()
    )
    num_tasks = 1 + max((row.last_task for row in stats), default=0)
    return {row.part: row.size for row in stats}, sum(
        row.files - 1 for row in stats
    ) > FILES_PER_TASK * num_tasks


def select_partition_days(row_counts: Mapping[str, int]) -> set[str]:
    """Select the days that get their own partition: the ``MAX_SPARSE_DAYS`` largest, plus all dense days.

    The limit prevents a device with a faulty clock from creating one partition per message.
    """
    largest_days = sorted(row_counts, key=lambda day: (row_counts[day], day))[
        -MAX_SPARSE_DAYS:
    ]
    return {
        *largest_days,
        *(
            day
            for day, row_count in row_counts.items()
            if row_count >= DENSE_DAY_MIN_ROWS
        ),
    }
