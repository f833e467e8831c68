"""Mitigate data skew so that a hot key's rows are not all processed by one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from sensorloom.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.sensorloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000
_MAX_LISTED_KEYS = 10_000
_MAX_BROADCAST_KEYS = 250_000
_MAX_BROADCAST_BYTES = 64 * 2**20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may sort before the key is split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits skewed partitions unless a downstream operator reuses the join's
    output partitioning. A null-safe join's partitioning cannot be reused, so the split always applies.
    """
    key_aliases = {key: f"_{key}_match" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and broadcast it if its JSON-serialized size is within the broadcast limit.

    Spark cannot estimate the size of an intermediate result and would shuffle the other side of a join
    before the size is known. Large DataFrames fall back to that shuffle join.
    """
    materialized = materialize(df)
    [[size_bytes]] = materialized.select(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).collect()
    return (
        broadcast(materialized) if size_bytes <= _MAX_BROADCAST_BYTES else materialized
    )


def broadcast_if_bounded(keys_df: DataFrame, at_most: int) -> DataFrame:
    """Broadcast a narrow DataFrame without measuring it if its known row count bound ``at_most`` is low enough."""
    return broadcast(keys_df) if at_most <= _MAX_BROADCAST_KEYS else keys_df


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    largest: int | None = None,
    at_most: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot if its row count exceeds ``get_max_group_rows``. If ``largest`` is set, only that many top keys
    count as hot, so every other key holds at most ``1 / largest`` of all rows. ``at_most`` is a known upper
    bound on rows per key; hot-key detection is skipped if it is within the threshold.
    """
    if at_most is not None and at_most <= get_max_group_rows(df.sparkSession):
        return df, None
    key_counts = df.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys = key_counts.filter(col("_size") > get_max_group_rows(df.sparkSession))
    if largest is not None:
        hot_keys = hot_keys.orderBy(desc("_size"), *keys).limit(largest)
    hot_keys = hot_keys.select(*keys)
    collected_keys = hot_keys.limit(_MAX_LISTED_KEYS + 1).toArrow()
    if collected_keys.num_rows == 0:
        return df, None
    if (
        collected_keys.num_rows <= _MAX_LISTED_KEYS
        and collected_keys.nbytes <= _MAX_BROADCAST_BYTES
    ):
        hot_keys = broadcast(
            df.sparkSession.createDataFrame(collected_keys, hot_keys.schema)
        )
    else:
        hot_keys = materialize(hot_keys)
    return skew_safe_join(df, hot_keys, keys, "left_anti"), skew_safe_join(
        df, hot_keys, keys, "left_semi"
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input with few partitions across all cores before expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
