"""Aggregate stored readings into the daily statistics table.

Each run uses one scan, one aggregation and one commit, regardless of how many dates it covers.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from sensorloom.functions.times import in_date_range
from sensorloom.operators import rollup
from sensorloom.operators.keyed import get_id_range_size
from sensorloom.scratch import materialize
from sensorloom.sources.layout import DayRange, count_rows_per_partition
from sensorloom.sources.warehouse import Transaction, Warehouse
from sensorloom.tables import DAILY_STATS, SENSOR_LOGS

log = logging.getLogger(__name__)

SQL_FUNCTION_NAME = "daily_rollup"


@dataclass(frozen=True)
class BackfillResult:
    """The backfilled dates, in ascending order, and the rows inserted for them."""

    dates: list[str]
    added: DataFrame


def upsert_statistics(
    transaction: Transaction,
    new_stats: DataFrame,
    partition_counts: Mapping[str, int],
    now: datetime,
) -> None:
    """Upsert ``new_stats``. ``partition_counts`` maps each of its dates to an upper bound on the row count."""
    row_count = sum(partition_counts.values())
    last_id = transaction.take_ids(DAILY_STATS, get_id_range_size(row_count))
    transaction.rewrite(
        DAILY_STATS,
        lambda existing: rollup.merge_statistics(
            existing, new_stats, last_id, row_count, now
        ),
        partition_counts,
    )


def roll_up_range(
    warehouse: Warehouse, start_date: date, end_date: date, now: datetime
) -> list[str]:
    """Recompute and upsert statistics for an inclusive date range. Return the dates that have readings."""
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}."
        )
    with warehouse.transaction() as transaction:
        logs = transaction.read(SENSOR_LOGS, DayRange(start_date, end_date))
        new_stats = materialize(
            rollup.compute_daily_statistics(
                logs.filter(in_date_range(logs.reading_ts, start_date, end_date))
            )
        )
        partition_counts = count_rows_per_partition(new_stats, DAILY_STATS)
        upsert_statistics(transaction, new_stats, partition_counts, now)
    log.info(
        "Rolled up %d dates from %s to %s.", len(partition_counts), start_date, end_date
    )
    return sorted(partition_counts)


def roll_up_day(
    warehouse: Warehouse, now: datetime, day: date | None = None
) -> list[str]:
    """Roll up a single date. Defaults to yesterday, as used by the nightly run."""
    day = day or now.date() - timedelta(days=1)
    return roll_up_range(warehouse, day, day, now)


def roll_up_last_days(
    warehouse: Warehouse, now: datetime, lookback_days: int
) -> list[str]:
    """Roll up today and the preceding ``lookback_days`` days."""
    return roll_up_range(
        warehouse, now.date() - timedelta(days=lookback_days), now.date(), now
    )


def backfill(warehouse: Warehouse, now: datetime) -> BackfillResult:
    """Roll up only the dates that have readings but no statistics rows."""
    with warehouse.transaction() as transaction:
        missing_dates = materialize(
            rollup.find_missing_dates(
                transaction.read(SENSOR_LOGS), transaction.read(DAILY_STATS)
            )
        )
        logs = transaction.read(
            SENSOR_LOGS, count_rows_per_partition(missing_dates, DAILY_STATS)
        )
        new_stats = materialize(
            rollup.compute_daily_statistics(rollup.filter_by_dates(logs, missing_dates))
        )
        partition_counts = count_rows_per_partition(new_stats, DAILY_STATS)
        row_count = sum(partition_counts.values())
        empty_stats = DAILY_STATS.empty(warehouse.spark)
        inserts = rollup.merge_statistics(
            empty_stats,
            new_stats,
            transaction.take_ids(DAILY_STATS, get_id_range_size(row_count)),
            row_count,
            now,
        )
        transaction.append(DAILY_STATS, inserts, days=partition_counts)
    log.info(
        "Filled %d missing dates: %s", len(partition_counts), sorted(partition_counts)
    )
    return BackfillResult(sorted(partition_counts), transaction.written(DAILY_STATS))


def register_sql_function(logs: DataFrame) -> None:
    """Let this session's SQL call ``SELECT * FROM daily_rollup(DATE '2024-01-30')``.

    The optimizer moves the date below the aggregation, so a call scans only that day's readings.
    """
    statistics = rollup.compute_daily_statistics(logs)
    statistics.withColumn(
        "record_count", statistics.record_count.cast("int")
    ).createOrReplaceTempView(f"{SQL_FUNCTION_NAME}_of_all_dates")
    logs.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION_NAME}(target_date DATE) RETURNS TABLE "
        f"RETURN SELECT * FROM {SQL_FUNCTION_NAME}_of_all_dates WHERE stat_date = target_date"
    )
