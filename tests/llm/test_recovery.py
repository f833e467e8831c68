"""Tests that operators that shuffle return the same rows after executor loss."""

import pytest

from sensorloom.llm import queries


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when its only executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.near_duplicate_classes, queries.archive_round_trip],
)
def test_recomputes_result_from_shared_storage_after_executor_loss(
    spark, data_root, query
):
    result_df = query(spark, data_root / "sf0.001")
    rows_before = sorted(result_df.collect(), key=repr)
    simulate_executor_loss(spark)
    assert rows_before and sorted(result_df.collect(), key=repr) == rows_before
