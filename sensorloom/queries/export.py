"""Shared constants and helpers for running queries against the exported tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorloom.clock import fixed_clock
from sensorloom.scratch import new_scratch_path
from sensorloom.sources.parquet import ParquetSource, table_path
from sensorloom.sources.topics import FolderTopics
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.runner import Schedule
from sensorloom.tables import Table

# Time range covered by the export. All queries use its end as the current time.
START = datetime(2024, 1, 17)
NOW = datetime(2024, 1, 30, 18)

RUN_ONCE_SCHEDULE = Schedule(clock=fixed_clock(NOW))


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an exported table as a streaming DataFrame."""
    return ParquetSource(table_path(folder, table)).stream(spark, table)


def create_warehouse(
    spark: SparkSession, folder: str | None = None, *tables: Table
) -> Warehouse:
    """Create an isolated warehouse for a single run, seeded with the exported ``tables``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.adopt({table: table_path(folder, table) for table in tables})
    return warehouse


def create_topics(spark: SparkSession) -> FolderTopics:
    """Create empty, isolated topics for a single run."""
    return FolderTopics(new_scratch_path(spark, "topics"))
