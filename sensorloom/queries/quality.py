"""Table profiling queries and data quality checks for sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import profile, quality
from sensorloom.operators.keyed import union_all
from sensorloom.plans.readings import check_ranges, drop_duplicates
from sensorloom.queries.export import NOW, START, create_warehouse
from sensorloom.queries.sql_parts import (
    MEASURES_SQL,
    NOW_SQL,
    VALUE_NAMES,
    expand_template,
)
from sensorloom.sources.parquet import read_table
from sensorloom.tables import ANALYST_TABLES, DEVICES, SENSOR_LOGS, STORED_TABLES, TIME

_SAMPLE_SEED = 42


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact row count of every stored table."""
    return profile.count_table_rows(
        {table.name: read_table(spark, folder, table) for table in STORED_TABLES}
    )


TABLE_ROW_COUNTS_SQL = """
    SELECT 'alerts' AS table_name, 1 AS list_no, count(*) AS row_count FROM alerts
    UNION ALL SELECT 'daily_stats', 2, count(*) FROM daily_stats
    UNION ALL SELECT 'devices', 3, count(*) FROM devices
    UNION ALL SELECT 'outbox_events', 4, count(*) FROM outbox_events
    UNION ALL SELECT 'sensor_logs', 5, count(*) FROM sensor_logs"""


def column_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and non-null count per column for the four analyst tables."""
    return union_all(
        *(
            profile.column_ranges(table.name, read_table(spark, folder, table))
            for table in ANALYST_TABLES
        )
    )


def _column_range_sql(table: str, column: str, sql_type: str) -> str:
    to_string_template = (
        "replace(strftime(@, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
        if sql_type == TIME
        else "@::VARCHAR"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                      {expand_template(to_string_template, (f"min({column})",))} AS min_value,
                      {expand_template(to_string_template, (f"max({column})",))} AS max_value,
                      count({column}) AS non_null_count, count(*) AS total_rows FROM {table}"""


COLUMN_RANGE_PROFILE_SQL = " UNION ALL ".join(
    _column_range_sql(table.name, column, sql_type)
    for table in ANALYST_TABLES
    for column, sql_type in table.types.items()
    if column not in ("metadata", "acknowledged", "resolved")
)


def random_row_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a uniform random sample of ten readings from the whole table."""
    readings_df = read_table(spark, folder, SENSOR_LOGS).drop("metadata", "created_at")
    return profile.sample_rows(readings_df, "log_id", size=10, seed=_SAMPLE_SEED)


def reading_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of readings per status, for a pie chart."""
    return profile.compute_category_distribution(
        read_table(spark, folder, SENSOR_LOGS), "status", "reading_count"
    )


READING_STATUS_SHARE_SQL = """
    SELECT status, count(*) AS reading_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM sensor_logs GROUP BY status"""


def sensor_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Store the valid readings separately and return the out-of-range values."""
    return check_ranges(create_warehouse(spark), read_table(spark, folder, SENSOR_LOGS))


SENSOR_RANGE_CHECK_SQL = f"""
    SELECT log_id, measure_name, device_id, reading_ts, measured_value,
           if(measured_value < low, 'low', 'high') AS violation
    FROM sensor_logs UNPIVOT (measured_value FOR measure_name IN ({MEASURES_SQL}))
    JOIN (VALUES ('temperature', -50, 100), ('humidity', 0, 100), ('pressure', 900, 1100), ('battery_level', 0, 100))
         ranges (measure_name, low, high) USING (measure_name)
    WHERE measured_value NOT BETWEEN low AND high"""


def duplicate_reading_check(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings by device and timestamp, keeping the first, and return the dropped duplicates."""
    return drop_duplicates(
        create_warehouse(spark), read_table(spark, folder, SENSOR_LOGS)
    )


DUPLICATE_READING_CHECK_SQL = f"""
    SELECT log_id, device_id, reading_ts, first(log_id) OVER copies AS kept_log_id,
           {expand_template("(@ IS NOT DISTINCT FROM first(@) OVER copies)", VALUE_NAMES, " AND ")} AS same_values
    FROM sensor_logs WINDOW copies AS (PARTITION BY device_id, reading_ts ORDER BY log_id)
    QUALIFY log_id <> kept_log_id"""


def device_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-device counts of out-of-range, empty, duplicate and late readings, and the longest reporting gap."""
    return quality.build_quality_scorecard(
        read_table(spark, folder, DEVICES),
        read_table(spark, folder, SENSOR_LOGS),
        START,
        NOW,
    )


DEVICE_QUALITY_SCORECARD_SQL = f"""
    WITH gaps AS (
        SELECT log_id,
               epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER (PARTITION BY device_id ORDER BY reading_ts)) AS gap
        FROM sensor_logs WHERE reading_ts BETWEEN TIMESTAMP '2024-01-17' AND {NOW_SQL})
    SELECT device_id, count(log_id) AS reading_count,
           count(*) FILTER (temperature NOT BETWEEN -50 AND 100 OR humidity NOT BETWEEN 0 AND 100
                OR pressure NOT BETWEEN 900 AND 1100 OR battery_level NOT BETWEEN 0 AND 100) AS out_of_range_count,
           count(log_id) FILTER (coalesce({MEASURES_SQL}) IS NULL) AS empty_count,
           count(log_id) - count(DISTINCT reading_ts) AS duplicate_count,
           count(*) FILTER (l.created_at > reading_ts + INTERVAL 1 HOUR) AS late_count,
           nullif(max(gap), 0) / 1e6 AS longest_gap_s
    FROM devices LEFT JOIN sensor_logs l USING (device_id) LEFT JOIN gaps USING (log_id) GROUP BY ALL"""
