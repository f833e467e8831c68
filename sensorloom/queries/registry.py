"""Queries that list and update the device registry."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorloom.operators import devices
from sensorloom.operators.keyed import union_all
from sensorloom.plans.registry import apply_requests, remove_devices
from sensorloom.queries.export import NOW, create_warehouse
from sensorloom.queries.sql_parts import NOW_SQL, expand_template, json_object_sql
from sensorloom.sources.parquet import read_table
from sensorloom.tables import ANALYST_TABLES, DEVICE_REQUESTS, DEVICES, SENSOR_LOGS


def device_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 active temperature devices, ordered by ID."""
    return devices.device_list(
        read_table(spark, folder, DEVICES), status="active", device_type="temperature"
    )


DEVICE_LIST_SQL = """
    SELECT (row_number() OVER (ORDER BY device_id))::INT AS list_no,
           device_id, device_name, device_type, device_location, status
    FROM devices WHERE status = 'active' AND device_type = 'temperature' QUALIFY list_no <= 50"""


def devices_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return all columns of every active device."""
    return devices.filter_devices(read_table(spark, folder, DEVICES), status="active")


DEVICES_BY_STATUS_SQL = "SELECT * FROM devices WHERE status = 'active'"


def device_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and active device counts per type, ranked by total count descending."""
    return devices.summarize_device_types(read_table(spark, folder, DEVICES))


DEVICE_TYPE_SUMMARY_SQL = """
    SELECT device_type, count(*) AS device_count, count(*) FILTER (status = 'active') AS active_count,
           (row_number() OVER (ORDER BY count(*) DESC, device_type))::INT AS rank_no
    FROM devices GROUP BY device_type"""


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return active devices that have not reported in the last 24 hours, including those that never reported."""
    logs_df = read_table(spark, folder, SENSOR_LOGS)
    return devices.silent_devices(
        devices_by_status(spark, folder), logs_df, NOW - timedelta(hours=24)
    )


SILENT_DEVICES_SQL = f"""
    SELECT device_id, device_name, device_type, device_location,
           max(coalesce(l.created_at, reading_ts)) AS last_heard_at
    FROM devices d LEFT JOIN sensor_logs l USING (device_id) WHERE d.status = 'active'
    GROUP BY ALL HAVING (last_heard_at > {NOW_SQL} - INTERVAL 24 HOUR) IS NOT TRUE"""


def device_registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all upsert and delete requests in order and return the updated registry."""
    warehouse = create_warehouse(spark, folder, DEVICES)
    apply_requests(warehouse, read_table(spark, folder, DEVICE_REQUESTS))
    return warehouse.read(DEVICES)


DEVICE_REGISTRY_MERGE_SQL = f"""
    WITH asked AS (
        SELECT request_id, requested_at, device_id,
               if(json_exists(doc, '$.device_name'), doc ->> 'device_name', 'Unknown') AS device_name,
               if(json_exists(doc, '$.device_type'), doc ->> 'device_type', 'unknown') AS device_type,
               doc ->> 'location' AS device_location,
               if(json_exists(doc, '$.status'), doc ->> 'status', 'active') AS status
        FROM (SELECT *, {json_object_sql("request_body")} AS doc FROM device_requests)
        WHERE request_type = 'upsert' AND doc IS NOT NULL
          AND {expand_template("coalesce(json_type(doc, '$.@'), 'NULL') IN ('NULL', 'VARCHAR')",
                    ("device_name", "device_type", "location", "status"), " AND ")}),
    versions AS (
        SELECT device_id, device_name, device_type, device_location, status, created_at, updated_at,
               NULL AS request_id
        FROM devices
        UNION ALL
        SELECT device_id, device_name, device_type, device_location, status, requested_at, requested_at, request_id
        FROM asked
        WHERE length(device_id) <= 100 AND length(device_name) <= 255 AND length(device_type) <= 100
          AND coalesce(length(device_location), 0) <= 255 AND coalesce(length(status), 0) <= 50)
    SELECT device_id, device_name, device_type, device_location, status,
           first(created_at) OVER history AS created_at, updated_at
    FROM versions v
    WHERE NOT EXISTS (FROM device_requests d WHERE d.request_type = 'delete' AND d.device_id = v.device_id
                      AND (v.request_id IS NULL OR d.request_id > v.request_id))
    WINDOW history AS (PARTITION BY device_id ORDER BY request_id NULLS FIRST)
    QUALIFY lead(request_id) OVER history IS NULL"""


def device_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete devices that have a delete request and return the remaining rows of the four analyst tables."""
    warehouse = create_warehouse(spark, folder, *ANALYST_TABLES)
    remove_devices(warehouse, read_table(spark, folder, DEVICE_REQUESTS))
    remaining_dfs = (
        warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            col(table.columns[0]).cast("string").alias("row_id"),
            "device_id",
        )
        for table in ANALYST_TABLES
    )
    return union_all(*remaining_dfs)


DEVICE_CASCADE_DELETE_SQL = """
    FROM (SELECT 'devices' AS table_name, device_id AS row_id, device_id FROM devices
          UNION ALL SELECT 'sensor_logs', log_id::VARCHAR, device_id FROM sensor_logs
          UNION ALL SELECT 'daily_stats', stat_id::VARCHAR, device_id FROM daily_stats
          UNION ALL SELECT 'alerts', alert_id::VARCHAR, device_id FROM alerts)
    WHERE device_id NOT IN (
        SELECT device_id FROM devices JOIN device_requests USING (device_id) WHERE request_type = 'delete')"""
