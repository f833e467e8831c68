"""Queries for alert generation, alert lifecycle and response reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from sensorloom.operators.alerts import build_response_report
from sensorloom.plans.alerts import apply_alert_actions
from sensorloom.queries.export import RUN_ONCE_SCHEDULE, create_warehouse, stream_table
from sensorloom.sources.parquet import read_table
from sensorloom.streaming.reading_stats import start_threshold_alerts
from sensorloom.tables import ALERTS, DEVICES, SENSOR_LOGS, USER_ACTIONS

STANDARD_ALERT_RULES = """
    SELECT * FROM (VALUES (1, 'high_temperature', 'warning', 'temperature', 'above', 35),
                          (2, 'high_temperature', 'critical', 'temperature', 'above', 50),
                          (3, 'low_battery', 'warning', 'battery_level', 'below', 20))
    AS rules (rule_id, alert_type, severity, measure, direction, threshold_value)"""


def threshold_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the standard alert rules to the readings stream and return the resulting alerts."""
    warehouse = create_warehouse(spark)
    logs = stream_table(spark, folder, SENSOR_LOGS)
    start_threshold_alerts(
        logs, spark.sql(STANDARD_ALERT_RULES), warehouse, RUN_ONCE_SCHEDULE
    ).awaitTermination()
    return warehouse.read(ALERTS).select(
        get_json_object("metadata", "$.log_id").cast("bigint").alias("log_id"),
        "alert_type",
        "severity",
        "alert_id",
        "device_id",
        "alert_ts",
        "threshold_value",
        "actual_value",
        "acknowledged",
        "resolved",
    )


THRESHOLD_ALERT_STREAM_SQL = """
    SELECT log_id, alert_type, severity, device_id, reading_ts AS alert_ts,
           threshold::DECIMAL(10, 2) AS threshold_value, actual::DECIMAL(10, 2) AS actual_value,
           false AS acknowledged, false AS resolved
    FROM (SELECT *, 'high_temperature' AS alert_type, 'warning' AS severity, 35 AS threshold, temperature AS actual
          FROM sensor_logs WHERE temperature > 35
          UNION ALL SELECT *, 'high_temperature', 'critical', 50, temperature FROM sensor_logs WHERE temperature > 50
          UNION ALL SELECT *, 'low_battery', 'warning', 20, battery_level FROM sensor_logs WHERE battery_level < 20)"""


def alert_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of each alert after applying users' acknowledge and resolve actions."""
    warehouse = create_warehouse(spark, folder, ALERTS)
    apply_alert_actions(warehouse, read_table(spark, folder, USER_ACTIONS))
    state_columns = (
        "acknowledged",
        "acknowledged_at",
        "acknowledged_by",
        "resolved",
        "resolved_at",
    )
    return warehouse.read(ALERTS).select("alert_id", "device_id", *state_columns)


ALERT_LIFECYCLE_SQL = """
    WITH firsts AS (
        FROM user_actions
        QUALIFY row_number() OVER (PARTITION BY alert_id, action_type ORDER BY acted_at, action_id) = 1)
    SELECT a.alert_id, a.device_id, if(k.acted_at IS NULL, acknowledged, true) AS acknowledged,
           coalesce(k.acted_at, acknowledged_at) AS acknowledged_at,
           if(k.acted_at IS NULL, acknowledged_by, k.user_id) AS acknowledged_by,
           if(r.acted_at IS NULL, resolved, true) AS resolved, coalesce(r.acted_at, resolved_at) AS resolved_at
    FROM alerts a
    LEFT JOIN firsts k ON k.alert_id = a.alert_id AND k.action_type = 'acknowledge' AND a.acknowledged IS NOT TRUE
    LEFT JOIN firsts r ON r.alert_id = a.alert_id AND r.action_type = 'resolve' AND a.resolved IS NOT TRUE"""


def alert_response_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return open alert counts and median times to acknowledge and resolve, by device type and severity."""
    return build_response_report(
        read_table(spark, folder, ALERTS), read_table(spark, folder, DEVICES)
    )


ALERT_RESPONSE_REPORT_SQL = """
    SELECT device_type, severity, count(*) AS alert_count, count(*) FILTER (resolved IS NOT TRUE) AS open_count,
           count(*) FILTER (acknowledged IS NOT TRUE) AS unacknowledged_count,
           min(alert_ts) FILTER (resolved IS NOT TRUE) AS oldest_open_at,
           median(epoch_us(acknowledged_at) - epoch_us(alert_ts))
               FILTER (acknowledged AND acknowledged_at >= alert_ts) / 1e6 AS median_ack_s,
           median(epoch_us(resolved_at) - epoch_us(alert_ts))
               FILTER (resolved AND resolved_at >= alert_ts) / 1e6 AS median_resolve_s
    FROM alerts JOIN devices USING (device_id) GROUP BY ALL"""
