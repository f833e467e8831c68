"""Analytical queries over stored readings and daily statistics."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import fleet
from sensorloom.operators.read_models import labelled_logs
from sensorloom.plans.adhoc_sql import register_views, run_select
from sensorloom.plans.readings import correlate_climate
from sensorloom.queries.export import NOW, create_warehouse
from sensorloom.queries.sql_parts import FIGURES_SQL, NOW_SQL, VALUES_SQL, mean_sql
from sensorloom.sources.parquet import read_table
from sensorloom.tables import (
    DAILY_STATS,
    DEVICE_LABELS,
    DEVICES,
    READING_VALUES,
    SENSOR_LOGS,
)

FEATURED_DEVICE = "DV-0000001"

# Spark SQL. Each table is pre-aggregated to one row per device to avoid join fan-out.
DEVICE_TYPE_ACTIVITY_QUERY = """
    SELECT device_type,
           count(*) AS device_count,
           coalesce(sum(readings), 0) AS reading_count,
           try_divide(double(sum(temperature_sum)), sum(temperatures)) AS avg_temperature,
           coalesce(sum(days), 0) AS stat_rows,
           coalesce(sum(unresolved), 0) AS open_alerts
    FROM devices
    LEFT JOIN (SELECT device_id, count(*) AS readings, count(temperature) AS temperatures,
                      sum(temperature::decimal(8, 2)) AS temperature_sum
               FROM sensor_logs GROUP BY device_id) USING (device_id)
    LEFT JOIN (SELECT device_id, count(*) AS days FROM daily_stats GROUP BY device_id) USING (device_id)
    LEFT JOIN (SELECT device_id, count(*) AS unresolved FROM alerts
               WHERE resolved IS NOT TRUE GROUP BY device_id) USING (device_id)
    GROUP BY device_type"""

_MEAN_TEMPERATURE_SQL = mean_sql("temperature")
_DEVICE_LABELS_SQL = (
    "(SELECT device_id, device_name, device_type, device_location FROM devices)"
)


def _read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SENSOR_LOGS)


def avg_temperature_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean temperature per device over the last 24 hours."""
    return fleet.compute_average_temperatures(
        fleet.filter_last_hours(_read_logs(spark, folder), NOW, 24)
    )


AVG_TEMPERATURE_24H_SQL = f"""
    SELECT device_id, {_MEAN_TEMPERATURE_SQL} AS avg_temp
    FROM sensor_logs WHERE reading_ts > {NOW_SQL} - INTERVAL 24 HOUR GROUP BY ALL"""


def adhoc_sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run an ad hoc SQL query over the four stored tables to summarize activity by device type."""
    register_views(lambda table: read_table(spark, folder, table))
    return run_select(spark, DEVICE_TYPE_ACTIVITY_QUERY).rows


ADHOC_SQL_QUERY_SQL = f"""
    SELECT device_type, count(*) FILTER (kind = 'device') AS device_count,
           count(*) FILTER (kind = 'reading') AS reading_count, {_MEAN_TEMPERATURE_SQL} AS avg_temperature,
           count(*) FILTER (kind = 'day') AS stat_rows, count(*) FILTER (kind = 'alert') AS open_alerts
    FROM (SELECT device_id, 'reading' AS kind, temperature FROM sensor_logs
          UNION ALL SELECT device_id, 'device', NULL FROM devices
          UNION ALL SELECT device_id, 'day', NULL FROM daily_stats
          UNION ALL SELECT device_id, 'alert', NULL FROM alerts WHERE resolved IS NOT TRUE)
    JOIN devices USING (device_id) GROUP BY ALL"""


def fleet_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the device count, reading count and overall mean temperature."""
    return fleet.summarize_fleet(
        read_table(spark, folder, DEVICES), _read_logs(spark, folder)
    )


FLEET_OVERVIEW_SQL = f"""
    SELECT (SELECT count(*) FROM devices) AS device_count, count(*) AS reading_count,
           count(temperature) AS temperature_count, {_MEAN_TEMPERATURE_SQL} AS avg_temperature
    FROM sensor_logs"""


def daily_log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per calendar day, ranked from the most recent day."""
    return fleet.count_readings_per_day(_read_logs(spark, folder))


DAILY_LOG_COUNTS_SQL = """
    SELECT *, (row_number() OVER (ORDER BY reading_date DESC))::INT AS recency
    FROM (SELECT reading_ts::DATE AS reading_date, count(*) AS reading_count FROM sensor_logs GROUP BY ALL)"""


def device_log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per device."""
    return fleet.count_readings_per_device(_read_logs(spark, folder))


DEVICE_LOG_COUNTS_SQL = (
    "SELECT device_id, count(*) AS reading_count FROM sensor_logs GROUP BY ALL"
)


def device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all readings for ``FEATURED_DEVICE``."""
    return fleet.filter_by_device(_read_logs(spark, folder), FEATURED_DEVICE)


DEVICE_READINGS_SQL = "SELECT * FROM sensor_logs WHERE device_id = 'DV-0000001'"


def device_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last hour of temperatures for ``FEATURED_DEVICE``, numbered in time order for a line chart."""
    recent_logs = fleet.filter_last_hours(device_readings(spark, folder), NOW, 1)
    return fleet.build_temperature_series(recent_logs).drop("device_id")


DEVICE_TIME_SERIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY reading_ts, log_id) AS point_no, log_id, reading_ts, temperature
    FROM sensor_logs WHERE device_id = 'DV-0000001' AND reading_ts > {NOW_SQL} - INTERVAL 1 HOUR"""


def readings_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return all readings dated today."""
    return fleet.filter_by_date(_read_logs(spark, folder), NOW.date())


READINGS_TODAY_SQL = "SELECT * FROM sensor_logs WHERE reading_ts::DATE = '2024-01-30'"


def readings_last_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Return the temperature readings from the last 24 hours."""
    return fleet.filter_temperature_readings(
        fleet.filter_last_hours(_read_logs(spark, folder), NOW, 24)
    )


READINGS_LAST_24H_SQL = f"""
    SELECT log_id, device_id, reading_ts, temperature
    FROM sensor_logs WHERE temperature IS NOT NULL AND reading_ts > {NOW_SQL} - INTERVAL 24 HOUR"""


def top_devices_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five devices with the highest mean temperature."""
    return fleet.get_top_devices_by_temperature(_read_logs(spark, folder))


TOP_DEVICES_BY_TEMPERATURE_SQL = f"""
    SELECT (row_number() OVER (ORDER BY avg_temperature DESC, device_id))::INT AS rank_no, *
    FROM (SELECT device_id, {_MEAN_TEMPERATURE_SQL} AS avg_temperature, count(*) AS temperature_count
          FROM sensor_logs WHERE temperature IS NOT NULL GROUP BY ALL)
    QUALIFY rank_no <= 5"""


def hottest_device_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return the device with the highest mean temperature today."""
    return fleet.get_top_devices_by_temperature(readings_today(spark, folder), 1).drop(
        "rank_no"
    )


HOTTEST_DEVICE_TODAY_SQL = f"""
    SELECT device_id, {_MEAN_TEMPERATURE_SQL} AS avg_temperature, count(*) AS temperature_count
    FROM ({READINGS_TODAY_SQL}) WHERE temperature IS NOT NULL
    GROUP BY ALL ORDER BY avg_temperature DESC, device_id LIMIT 1"""


def temperature_stats_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and mean temperature per device."""
    return fleet.compute_temperature_stats(_read_logs(spark, folder))


TEMPERATURE_STATS_PER_DEVICE_SQL = f"""
    SELECT device_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
           {_MEAN_TEMPERATURE_SQL} AS avg_temperature
    FROM sensor_logs GROUP BY ALL"""


def low_battery_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the devices that have reported a battery level below 20 percent."""
    return fleet.low_battery_devices(_read_logs(spark, folder))


LOW_BATTERY_DEVICES_SQL = """
    SELECT device_id, count(*) AS low_readings, min(battery_level) AS min_battery_level, max(reading_ts) AS last_low_at
    FROM sensor_logs WHERE battery_level < 20 GROUP BY ALL"""


def temperature_humidity_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Write temperature and humidity pairs for a scatter plot, and return their correlation."""
    return correlate_climate(create_warehouse(spark), _read_logs(spark, folder))


TEMPERATURE_HUMIDITY_CORRELATION_SQL = f"""
    SELECT count(*) AS pair_count, {_MEAN_TEMPERATURE_SQL} AS avg_temperature, {mean_sql("humidity")} AS avg_humidity,
           nullif(corr(temperature, humidity), 'NaN') AS correlation
    FROM sensor_logs WHERE temperature IS NOT NULL AND humidity IS NOT NULL"""


def devices_with_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reporting device to its latest reading."""
    return fleet.get_latest_readings(
        read_table(spark, folder, DEVICES), _read_logs(spark, folder)
    )


DEVICES_WITH_LATEST_READING_SQL = f"""
    SELECT d.*, log_id, reading_ts, {VALUES_SQL} FROM {_DEVICE_LABELS_SQL} d JOIN sensor_logs USING (device_id)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY reading_ts DESC, log_id DESC) = 1"""


def hourly_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return fleet-wide temperature statistics in hourly buckets."""
    return fleet.compute_trend(_read_logs(spark, folder), "temperature", "hour")


HOURLY_TEMPERATURE_TREND_SQL = f"""
    SELECT date_trunc('hour', reading_ts) AS bucket_start, count(*) AS reading_count,
           {_MEAN_TEMPERATURE_SQL} AS avg_temperature, min(temperature) AS min_temperature,
           max(temperature) AS max_temperature
    FROM sensor_logs GROUP BY ALL"""


def reporting_devices_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of reporting devices per day and per trailing week."""
    return fleet.estimate_reporting_devices(_read_logs(spark, folder))


def logs_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings 1,001 to 11,000 in ``log_id`` order, enriched with device labels."""
    enriched_logs = labelled_logs(
        _read_logs(spark, folder), read_table(spark, folder, DEVICES)
    )
    rows = enriched_logs.select(
        "log_id", "device_id", "reading_ts", *READING_VALUES, *DEVICE_LABELS
    )
    return fleet.paginate(rows, "log_id", offset=1000, size=10_000)


LOGS_PAGE_SQL = f"""
    SELECT row_number() OVER (ORDER BY log_id) AS row_no, log_id, device_id, reading_ts, {VALUES_SQL},
           device_name, device_type, device_location
    FROM sensor_logs JOIN {_DEVICE_LABELS_SQL} USING (device_id) QUALIFY row_no BETWEEN 1001 AND 11000"""


def daily_stats_last_7_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored daily statistics dated seven days ago or later."""
    return fleet.filter_recent_statistics(
        read_table(spark, folder, DAILY_STATS), NOW.date()
    )


DAILY_STATS_LAST_7_DAYS_SQL = f"""
    SELECT device_id, stat_date, stat_id, {FIGURES_SQL} FROM daily_stats WHERE stat_date >= '2024-01-23'"""


def newest_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent daily statistics rows."""
    return fleet.get_latest_statistics(read_table(spark, folder, DAILY_STATS))


NEWEST_DAILY_STATS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY stat_date DESC, stat_id DESC))::INT AS recency,
           stat_id, device_id, stat_date, {FIGURES_SQL}
    FROM daily_stats QUALIFY recency <= 10"""
