"""Key-based DataFrame helpers: top-N, deduplication, anti joins, upserts and surrogate ids."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64, zeroifnull

SortOrder = Sequence[Column | str]

_ROWS_PER_BUCKET = 100_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def top_n(df: DataFrame, order_by: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the first ``limit`` rows, ranked from 1. Every task emits up to that many rows, so keep it small."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows. This holds
    for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def anti_join(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``existing``, which may be much larger.

    A semi join first narrows the existing keys to those in ``df``. As long as ``df`` is small, Spark does
    this during the scan and never shuffles the large table.
    """
    matched_keys = existing.select(key).join(
        df.select(key).distinct(), key, "left_semi"
    )
    return df.join(matched_keys, key, "left_anti")


def anti_join_monotonic(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Like ``anti_join``, for a monotonically increasing key: skips files below the minimum key in ``df``."""
    min_key = df.select(F.min(key)).scalar()
    return df.join(existing.select(key).filter(col(key) >= min_key), key, "left_anti")


def upsert(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    keep: Collection[str] = (),
    add: Collection[str] = (),
) -> DataFrame:
    """Return ``existing`` with ``changes`` upserted. ``changes`` must have one row per key.

    Columns in ``changes`` overwrite existing values, even with null, except that columns in ``keep`` are
    set only on insert and counters in ``add`` are incremented. Columns missing from ``changes`` are
    unchanged in existing rows and null in inserted rows.
    """
    update_cols = [name for name in changes.columns if name not in keys]
    target = existing.withColumn("_stored", lit(True))
    source = changes.select(*keys, struct(*update_cols).alias("_change"))

    def merge_column(name: str) -> Column:
        if name not in update_cols:
            return col(name)
        if name in add:
            return (zeroifnull(name) + zeroifnull(col("_change")[name])).alias(name)
        use_source = (
            col("_stored").isNull() if name in keep else col("_change").isNotNull()
        )
        return when(use_source, col("_change")[name]).otherwise(col(name)).alias(name)

    return target.join(source, list(keys), "full").select(
        *map(merge_column, existing.columns)
    )


def get_id_range_size(max_rows: int) -> int:
    """Return the size of the id range that ``with_surrogate_ids`` may use for up to ``max_rows`` rows."""
    return max_rows * _get_bucket_count(max_rows)


def with_surrogate_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, last_id: int, max_rows: int
) -> DataFrame:
    """Assign each row a unique id from the ``get_id_range_size(max_rows)`` values after ``last_id``.

    ``df`` must be unique on ``keys`` and have at most ``max_rows`` rows. Rows are hashed into buckets and
    numbered within each, which avoids a global sort, is safe against hash collisions, and is deterministic
    across task retries.
    """
    num_buckets = _get_bucket_count(max_rows)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long")
    )
    return df.withColumn(
        id_col, (row_number - 1) * num_buckets + bucket + (last_id + 1)
    )


def count_by_label(df: DataFrame, label: Column | str) -> dict[str, int]:
    """Collect row counts per ``label`` value for reports. The label must have a small, fixed set of values."""
    return dict(sorted(df.groupBy(label).count().collect()))


def _get_bucket_count(row_count: int) -> int:
    return row_count // _ROWS_PER_BUCKET + 1
