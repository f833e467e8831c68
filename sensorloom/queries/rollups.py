"""Batch and streaming aggregations of readings per device and day or time window."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import rollup
from sensorloom.plans import daily_rollup
from sensorloom.queries.export import (
    NOW,
    RUN_ONCE_SCHEDULE,
    create_warehouse,
    stream_table,
)
from sensorloom.queries.sql_parts import (
    STATISTIC_NAMES,
    MEASURE_NAMES,
    NOW_SQL,
    daily_statistics_sql,
    expand_template,
    mean_sql,
)
from sensorloom.sources.parquet import read_table
from sensorloom.streaming.reading_stats import (
    start_daily_stats,
    start_device_state,
    start_sliding_stats,
)
from sensorloom.tables import DAILY_STATS, DEVICE_STATE, SENSOR_LOGS, SLIDING_TOTALS


def _rollup_upsert_sql(start_date: str, end_date: str) -> str:
    return f"""
    WITH fresh AS (FROM ({daily_statistics_sql("sensor_logs")}) WHERE stat_date BETWEEN '{start_date}' AND '{end_date}')
    SELECT fresh.*, CASE WHEN stat_id IS NULL THEN {NOW_SQL} ELSE created_at END AS created_at,
           {NOW_SQL} AS updated_at
    FROM fresh LEFT JOIN daily_stats USING (device_id, stat_date)
    UNION ALL
    SELECT * EXCLUDE (stat_id) FROM daily_stats ANTI JOIN fresh USING (device_id, stat_date)"""


def daily_rollup_nightly(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert yesterday's rollup into the daily statistics table and return the table."""
    warehouse = create_warehouse(spark, folder, SENSOR_LOGS, DAILY_STATS)
    daily_rollup.roll_up_day(warehouse, NOW)
    return warehouse.read(DAILY_STATS)


DAILY_ROLLUP_NIGHTLY_SQL = _rollup_upsert_sql("2024-01-29", "2024-01-29")


def daily_rollup_range(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute today and the previous seven days, and return the daily statistics table."""
    warehouse = create_warehouse(spark, folder, SENSOR_LOGS, DAILY_STATS)
    daily_rollup.roll_up_last_days(warehouse, NOW, 7)
    return warehouse.read(DAILY_STATS)


DAILY_ROLLUP_RANGE_SQL = _rollup_upsert_sql("2024-01-23", "2024-01-30")


def daily_rollup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill dates that have readings but no statistics and return the inserted rows."""
    return daily_rollup.backfill(
        create_warehouse(spark, folder, SENSOR_LOGS, DAILY_STATS), NOW
    ).added


DAILY_ROLLUP_BACKFILL_SQL = f"""
    SELECT *, {NOW_SQL} AS created_at, {NOW_SQL} AS updated_at
    FROM ({daily_statistics_sql("sensor_logs")}) ANTI JOIN daily_stats USING (stat_date)"""


def missing_stat_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates a backfill would process and their reading counts, without writing anything."""
    return rollup.find_missing_dates(
        read_table(spark, folder, SENSOR_LOGS), read_table(spark, folder, DAILY_STATS)
    )


MISSING_STAT_DATES_SQL = """
    SELECT reading_ts::DATE AS stat_date, count(*) AS reading_count FROM sensor_logs
    WHERE reading_ts::DATE NOT IN (SELECT stat_date FROM daily_stats) GROUP BY ALL"""


def daily_stats_from_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Compute today's rollup through the registered SQL table function."""
    daily_rollup.register_sql_function(read_table(spark, folder, SENSOR_LOGS))
    return spark.sql(
        f"SELECT * FROM {daily_rollup.SQL_FUNCTION_NAME}(DATE '{NOW.date()}')"
    )


DAILY_STATS_FROM_SQL_SQL = daily_statistics_sql(
    "(FROM sensor_logs WHERE reading_ts::DATE = '2024-01-30')"
)


def daily_stats_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily statistics incrementally from the readings stream, including late-arriving readings."""
    warehouse = create_warehouse(spark)
    start_daily_stats(
        stream_table(spark, folder, SENSOR_LOGS), warehouse, RUN_ONCE_SCHEDULE
    ).awaitTermination()
    return warehouse.read(DAILY_STATS).select(
        *rollup.DAY_KEY, *rollup.DAILY_METRIC_COLUMNS
    )


DAILY_STATS_REFRESH_STREAM_SQL = daily_statistics_sql("sensor_logs")


def sliding_24h_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-device statistics from the readings stream over a 24-hour window that slides every six hours."""
    warehouse = create_warehouse(spark)
    start_sliding_stats(
        stream_table(spark, folder, SENSOR_LOGS), warehouse, schedule=RUN_ONCE_SCHEDULE
    ).awaitTermination()
    return rollup.compute_sliding_statistics(warehouse.read(SLIDING_TOTALS))


SLIDING_24H_STATS_STREAM_SQL = f"""
    SELECT device_id, window_end, count(*) AS reading_count, {mean_sql("temperature")} AS avg_temperature,
           {mean_sql("humidity")} AS avg_humidity, min(temperature) AS min_temperature,
           max(temperature) AS max_temperature
    FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, reading_ts) + to_hours(unnest([6, 12, 18, 24])) AS window_end
          FROM sensor_logs)
    GROUP BY ALL"""


def device_running_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's most recently stored reading and running count, computed from the readings stream."""
    warehouse = create_warehouse(spark)
    start_device_state(
        stream_table(spark, folder, SENSOR_LOGS), warehouse, RUN_ONCE_SCHEDULE
    ).awaitTermination()
    return warehouse.read(DEVICE_STATE)


DEVICE_RUNNING_STATE_SQL = f"""
    SELECT device_id, log_id AS last_log_id, reading_ts AS last_reading_time, {expand_template("@ AS last_@", MEASURE_NAMES)},
           count(*) OVER (PARTITION BY device_id) AS total_logs_count
    FROM sensor_logs QUALIFY log_id = max(log_id) OVER (PARTITION BY device_id)"""


def daily_stats_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each device-day's stored statistics as current, stale, missing or orphaned (no readings)."""
    return rollup.audit_statistics_drift(
        read_table(spark, folder, SENSOR_LOGS), read_table(spark, folder, DAILY_STATS)
    )


DAILY_STATS_DRIFT_AUDIT_SQL = f"""
    SELECT device_id, stat_date,
           CASE WHEN stat_id IS NULL THEN 'missing' WHEN a.record_count IS NULL THEN 'orphan'
                WHEN {expand_template("a.@ IS NOT DISTINCT FROM s.@", STATISTIC_NAMES, " AND ")} THEN 'current'
                ELSE 'stale' END AS finding,
           s.record_count AS stored_count, coalesce(a.record_count, 0)::BIGINT AS actual_count,
           s.avg_temperature AS stored_avg_temperature, a.avg_temperature AS actual_avg_temperature
    FROM ({daily_statistics_sql("sensor_logs")}) a FULL JOIN daily_stats s USING (device_id, stat_date)"""
