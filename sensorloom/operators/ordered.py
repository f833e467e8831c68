"""Window functions that stay parallel under key skew.

A plain window sorts all rows of a key in one task, so it is used only for regular keys. Rows of hot
keys are range-partitioned into slices of roughly equal size and processed as a parallel prefix scan:
the window runs per slice and is combined with a carry aggregated from the preceding slices.

``order`` lists ascending sort columns that together are unique within a key. ``at_most`` is an optional
upper bound on the row count of any key; hot key detection is skipped if it is low enough.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    last,
    lit,
    max_by,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.skew import skew_safe_join, broadcast_if_small, split_hot_keys
from sensorloom.scratch import materialize

_VALUE_COLUMN = "_value"
_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row. ``value`` must not be null."""
    return _scan(
        df.withColumn(_VALUE_COLUMN, value),
        keys,
        order,
        name,
        within=lambda window: F.sum(_VALUE_COLUMN).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize=lambda slices: slices.groupBy(*keys, _SLICE_COLUMN).agg(
            F.sum(_VALUE_COLUMN).alias(_VALUE_COLUMN)
        ),
        across=lambda window: F.sum(_VALUE_COLUMN).over(_preceding_rows_window(window)),
        combine=lambda carry, local: carry + local,
        at_most=at_most,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 64-bit row number per key, starting at 1."""
    return with_running_total(df, keys, order, lit(1), name)


def with_global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    after: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Number all rows in ``order``, starting at ``after + 1``. A large input is handled as a single hot key."""
    sort_columns = {f"_rank{index}": column for index, column in enumerate(order)}
    keyed = df.withColumns({"_all": lit(0), **sort_columns})
    numbered = with_running_total(
        keyed, ["_all"], list(sort_columns), lit(1), name, at_most
    )
    return numbered.withColumn(name, col(name) + after).drop("_all", *sort_columns)


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of the same key."""

    def last_non_null(window: WindowSpec) -> Column:
        return last(_VALUE_COLUMN, ignorenulls=True).over(
            _preceding_rows_window(window)
        )

    def summarize(slices: DataFrame) -> DataFrame:
        non_null_sort_key = when(col(_VALUE_COLUMN).isNotNull(), struct(*order))
        return slices.groupBy(*keys, _SLICE_COLUMN).agg(
            max_by(_VALUE_COLUMN, non_null_sort_key).alias(_VALUE_COLUMN)
        )

    return _scan(
        df.withColumn(_VALUE_COLUMN, value),
        keys,
        order,
        name,
        within=last_non_null,
        summarize=summarize,
        across=last_non_null,
        combine=lambda carry, local: coalesce(local, carry),
        at_most=at_most,
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    count: int,
    name: str,
) -> DataFrame:
    """Add an array of ``value`` from up to ``count`` preceding rows, oldest first. ``value`` must not be null."""

    def collect_preceding(window: WindowSpec) -> Column:
        return collect_list(_VALUE_COLUMN).over(window.rowsBetween(-count, -1))

    def tail(values: Column) -> Column:
        return reverse(F.slice(reverse(values), 1, count))

    def summarize(slices: DataFrame) -> DataFrame:
        last_rows = top_n_per_key(
            slices,
            [*keys, _SLICE_COLUMN],
            [desc(column) for column in order],
            count,
            "_age",
        )
        oldest_first = sort_array(
            collect_list(struct("_age", _VALUE_COLUMN)), asc=False
        )
        return last_rows.groupBy(*keys, _SLICE_COLUMN).agg(
            oldest_first[_VALUE_COLUMN].alias(_VALUE_COLUMN)
        )

    return _scan(
        df.withColumn(_VALUE_COLUMN, value),
        keys,
        order,
        name,
        within=collect_preceding,
        summarize=summarize,
        across=lambda window: tail(flatten(collect_preceding(window))),
        combine=lambda carry, local: tail(concat(carry, local)),
    )


def compute_exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all distinct values of a key in memory, so this ranks them instead.
    """
    non_null = df.filter(col(value).isNotNull())
    counts = materialize(
        non_null.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    )
    ranked = with_running_total(counts, keys, [value], col("_copies"), "_through")
    with_totals = skew_safe_join(
        ranked, counts.groupBy(*keys).agg(F.sum("_copies").alias("_size")), keys
    )
    count_below = col("_through") - col("_copies")
    cumulative_count = col("_through")
    total = col("_size")
    middle = with_totals.filter(
        (2 * count_below <= total) & (2 * cumulative_count >= total)
    )
    return middle.groupBy(*keys).agg(avg(value).alias("median"))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    within: Callable[[WindowSpec], Column],
    summarize: Callable[[DataFrame], DataFrame],
    across: Callable[[WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
    at_most: int | None = None,
) -> DataFrame:
    """Apply the window function ``within`` to each key's ordered rows.

    For hot keys, ``summarize`` aggregates each slice to one row per key, ``across`` folds the summaries
    of the preceding slices into a carry, and ``combine`` merges that carry with the slice-local result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    regular, hot = split_hot_keys(df, keys, largest=num_partitions, at_most=at_most)
    result = regular.withColumn(name, within(Window.partitionBy(*keys).orderBy(*order)))
    if hot is not None:
        # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
        slices = materialize(
            hot.repartitionByRange(*keys, *order).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
        )
        carry = across(Window.partitionBy(*keys).orderBy(_SLICE_COLUMN))
        carries = summarize(slices).select(
            *keys, _SLICE_COLUMN, carry.alias(_CARRY_COLUMN)
        )
        local = slices.withColumn(
            name, within(Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order))
        )
        # There are fewer than two carries per shuffle partition, regardless of the row count.
        joined = skew_safe_join(
            local, broadcast_if_small(carries), [*keys, _SLICE_COLUMN]
        )
        combined = when(col(_CARRY_COLUMN).isNull(), col(name)).otherwise(
            combine(col(_CARRY_COLUMN), col(name))
        )
        result = result.unionByName(
            joined.withColumn(name, combined).drop(_SLICE_COLUMN, _CARRY_COLUMN)
        )
    return result.drop(_VALUE_COLUMN)
