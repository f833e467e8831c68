"""Queries that consume change events and build read models from events or stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorloom.operators import read_models
from sensorloom.operators.envelopes import open_envelopes
from sensorloom.operators.events import EVENT_TOPICS
from sensorloom.plans import read_model_sync
from sensorloom.plans.events import DEVICE_EVENT_COLUMNS, dispatch, replay_device_events
from sensorloom.plans.outbox import publish_entities
from sensorloom.queries.export import (
    NOW,
    RUN_ONCE_SCHEDULE,
    create_topics,
    create_warehouse,
    stream_table,
)
from sensorloom.queries.sql_parts import (
    MEASURE_NAMES,
    NOW_SQL,
    VALUES_SQL,
    VIEW_STATISTIC_NAMES,
    expand_template,
    json_integer_sql,
    json_number_sql,
    json_object_sql,
    json_string_sql,
)
from sensorloom.sources.parquet import read_table
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.read_models import start_event_dedup, start_read_models
from sensorloom.tables import (
    ALERT_VIEW,
    DAILY_STATS,
    DAILY_STATS_VIEW,
    DEVICE_SUMMARY,
    DEVICES,
    DOMAIN_EVENTS,
    EVENT_LEDGER,
    LOG_SUMMARY,
    MEASURE_TYPES,
    SENSOR_LOGS,
    Table,
)

_DEDUPLICATED_EVENTS_SQL = "FROM domain_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_seq) = 1"

_EVENT_HISTORY_CTES = f"""
    events AS (
        SELECT *, {json_string_sql("device_id")} AS device_id
        FROM (SELECT *, {json_object_sql("event_data")} AS doc {_DEDUPLICATED_EVENTS_SQL}) WHERE device_id <> ''),
    births AS (SELECT device_id, min(event_seq) AS born FROM events WHERE event_type = 'device.created' GROUP BY ALL),
    states AS (
        SELECT device_id, event_seq, event_ts, {json_string_sql("device_name")} AS device_name,
               {json_string_sql("device_type")} AS device_type, {json_string_sql("location")} AS device_location,
               if(event_seq = born AND NOT json_exists(doc, '$.status'), 'active', {json_string_sql("status")}) AS status,
               coalesce(try_cast({json_string_sql("created_at")} AS TIMESTAMP), event_ts) AS created_at
        FROM events JOIN births USING (device_id)
        WHERE event_seq = born OR (event_type = 'device.updated' AND event_seq > born)),
    attributes AS (
        SELECT device_id,
               {expand_template("last(@ ORDER BY event_seq) AS @", ("device_name", "device_type", "device_location", "status"))},
               first(created_at ORDER BY event_seq) AS created_at, last(event_ts ORDER BY event_seq) AS updated_at,
               count(*) - 1 AS update_count
        FROM states GROUP BY ALL),
    log_events AS (
        SELECT device_id, event_seq, {json_integer_sql("log_id")} AS log_id,
               try_cast({json_string_sql("timestamp")} AS TIMESTAMP) AS reading_ts,
               {expand_template(json_number_sql("@") + " AS @", MEASURE_NAMES)},
               try_cast({json_integer_sql("signal_strength")} AS INT) AS signal_strength,
               if(json_exists(doc, '$.status'), {json_string_sql("status")}, 'normal') AS status
        FROM events WHERE event_type = 'log.created'),
    first_logs AS (
        FROM log_events WHERE log_id IS NOT NULL QUALIFY event_seq = min(event_seq) OVER (PARTITION BY log_id))"""


def _stats_24h_sql(readings_relation: str) -> str:
    return f"""SELECT device_id, avg(temperature) AS avg_temperature_24h, avg(humidity) AS avg_humidity_24h,
                      min(temperature) AS min_temperature_24h, max(temperature) AS max_temperature_24h
               FROM {readings_relation} WHERE reading_ts >= {NOW_SQL} - INTERVAL 24 HOUR GROUP BY ALL"""


def _run_read_model_stream(
    spark: SparkSession, folder: str, *models: Table
) -> Warehouse:
    warehouse = create_warehouse(spark)
    start_read_models(
        stream_table(spark, folder, DOMAIN_EVENTS), warehouse, models, RUN_ONCE_SCHEDULE
    ).awaitTermination()
    return warehouse


def _cast_to_stored_precision(model_df: DataFrame, *excluded_columns: str) -> DataFrame:
    """Cast measure columns back to their stored decimal types, except for ``excluded_columns``.

    Read models use doubles to match the event payloads, but values copied from tables still fit their decimal types.
    """
    decimal_casts = {
        name: col(name).cast(sql_type)
        for name in model_df.columns
        for measure, sql_type in MEASURE_TYPES.items()
        if measure in name and name not in excluded_columns
    }
    return model_df.withColumns(decimal_casts)


def event_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Write one typed table per event type and return the target model of each event."""
    return dispatch(create_warehouse(spark), read_table(spark, folder, DOMAIN_EVENTS))


EVENT_DISPATCH_SQL = f"""
    SELECT DISTINCT event_seq, event_type,
           CASE event_type WHEN 'log.created' THEN 'log_summary' WHEN 'stats.updated' THEN 'daily_stats_view'
                WHEN 'alert.created' THEN 'alerts' ELSE 'device_summary' END AS target_model,
           {json_string_sql("device_id")} AS device_id,
           CASE event_type WHEN 'log.created' THEN {json_integer_sql("log_id")}
                WHEN 'stats.updated' THEN {json_integer_sql("stat_id")}
                WHEN 'alert.created' THEN {json_integer_sql("alert_id")} END AS entity_id,
           CASE event_type WHEN 'stats.updated' THEN {json_string_sql("date")}
                WHEN 'alert.created' THEN {json_string_sql("severity")} ELSE {json_string_sql("status")} END AS detail,
           CASE event_type WHEN 'log.created' THEN {json_number_sql("temperature")}
                WHEN 'stats.updated' THEN {json_number_sql("avg_temperature")} END AS temperature
    FROM (SELECT *, {json_object_sql("event_data")} AS doc FROM domain_events)
    WHERE event_type IN ('device.created', 'device.updated', 'log.created', 'stats.updated', 'alert.created')"""


def event_dedup_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the event stream by event ID and return the ledger of processed events."""
    warehouse = create_warehouse(spark)
    start_event_dedup(
        stream_table(spark, folder, DOMAIN_EVENTS), warehouse, RUN_ONCE_SCHEDULE
    ).awaitTermination()
    return warehouse.read(EVENT_LEDGER)


EVENT_DEDUP_LEDGER_SQL = f"SELECT event_id, event_seq AS first_seq, event_type, aggregate_id {_DEDUPLICATED_EVENTS_SQL}"


def device_events_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's attributes after replaying its create and update events."""
    summary_df = replay_device_events(
        create_warehouse(spark), read_table(spark, folder, DOMAIN_EVENTS)
    )
    return summary_df.select(*DEVICE_EVENT_COLUMNS)


DEVICE_EVENTS_APPLY_SQL = f"WITH {_EVENT_HISTORY_CTES} FROM attributes"


def read_model_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three read models from the event stream and return the device summary."""
    summary_df = _run_read_model_stream(
        spark, folder, LOG_SUMMARY, DAILY_STATS_VIEW
    ).read(DEVICE_SUMMARY)
    return summary_df.drop("created_at", "updated_at", "update_count")


READ_MODEL_STREAM_SQL = f"""
    WITH {_EVENT_HISTORY_CTES},
    counted AS (
        SELECT device_id, last(reading_ts ORDER BY event_seq) AS last_reading_time,
               {expand_template("last(@ ORDER BY event_seq) AS last_@", MEASURE_NAMES)}, count(*) AS logs
        FROM log_events JOIN births USING (device_id) WHERE event_seq > born GROUP BY ALL),
    recent AS (FROM ({_stats_24h_sql("first_logs")}) SEMI JOIN counted USING (device_id))
    SELECT device_id, device_name, device_type, device_location, status, counted.* EXCLUDE (device_id, logs),
           coalesce(logs, 0) AS total_logs_count, recent.* EXCLUDE (device_id)
    FROM attributes LEFT JOIN counted USING (device_id) LEFT JOIN recent USING (device_id)"""


def log_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the log summary from the event stream, with point-in-time device attributes."""
    return (
        _run_read_model_stream(spark, folder, LOG_SUMMARY)
        .read(LOG_SUMMARY)
        .drop("created_at")
    )


LOG_SUMMARY_STREAM_SQL = f"""
    WITH {_EVENT_HISTORY_CTES}
    SELECT log_id, l.device_id, device_name, device_type, device_location, l.* EXCLUDE (log_id, device_id, event_seq)
    FROM first_logs l ASOF LEFT JOIN states s ON l.device_id = s.device_id AND l.event_seq > s.event_seq"""


def daily_stats_view_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily stats view from the event stream.

    Each row has the latest statistics but keeps the ``stat_id`` and device attributes from its first write.
    """
    return (
        _run_read_model_stream(spark, folder, DAILY_STATS_VIEW)
        .read(DAILY_STATS_VIEW)
        .drop("created_at", "updated_at")
    )


DAILY_STATS_VIEW_STREAM_SQL = f"""
    WITH {_EVENT_HISTORY_CTES},
    days AS (
        SELECT device_id, try_cast({json_string_sql("date")} AS DATE) AS stat_date, min(event_seq) AS first_seq,
               first({json_integer_sql("stat_id")} ORDER BY event_seq) AS stat_id, last(doc ORDER BY event_seq) AS doc
        FROM events WHERE event_type = 'stats.updated' AND stat_date IS NOT NULL GROUP BY ALL)
    SELECT d.device_id, stat_date, stat_id, device_name, device_type,
           {expand_template(json_number_sql("@") + " AS @", VIEW_STATISTIC_NAMES)},
           try_cast({json_integer_sql("record_count")} AS INT) AS record_count
    FROM days d ASOF LEFT JOIN states s ON d.device_id = s.device_id AND d.first_seq > s.event_seq"""


def read_model_initial_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three read models from the stored tables and return the device summary."""
    warehouse = create_warehouse(spark)
    source_dfs = (
        read_table(spark, folder, table)
        for table in (DEVICES, SENSOR_LOGS, DAILY_STATS)
    )
    read_model_sync.initial_sync(warehouse, *source_dfs, NOW)
    summary_df = warehouse.read(DEVICE_SUMMARY).drop("updated_at", "update_count")
    return _cast_to_stored_precision(
        summary_df, "avg_temperature_24h", "avg_humidity_24h"
    )


READ_MODEL_INITIAL_SYNC_SQL = f"""
    WITH latest AS (
        SELECT device_id, max(reading_ts) AS last_reading_time,
               {expand_template("last(@ ORDER BY reading_ts, log_id) AS last_@", MEASURE_NAMES)}, count(*) AS logs
        FROM sensor_logs GROUP BY ALL),
    recent AS ({_stats_24h_sql("sensor_logs")})
    SELECT device_id, device_name, device_type, device_location, status, created_at,
           latest.* EXCLUDE (device_id, logs), coalesce(logs, 0) AS total_logs_count, recent.* EXCLUDE (device_id)
    FROM devices LEFT JOIN latest USING (device_id) LEFT JOIN recent USING (device_id)"""


def device_stats_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature and humidity statistics per device directly from the last 24 hours of readings."""
    return read_models.recent_figures(read_table(spark, folder, SENSOR_LOGS), NOW)


DEVICE_STATS_24H_SQL = _stats_24h_sql(
    "(SELECT * REPLACE (temperature::DOUBLE AS temperature) FROM sensor_logs)"
)


def log_summary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the log summary with all stored readings of registered devices and return it."""
    warehouse = create_warehouse(spark)
    read_model_sync.sync_logs(
        warehouse,
        read_table(spark, folder, SENSOR_LOGS),
        read_table(spark, folder, DEVICES),
    )
    return _cast_to_stored_precision(warehouse.read(LOG_SUMMARY))


LOG_SUMMARY_BACKFILL_SQL = f"""
    SELECT log_id, device_id, device_name, device_type, device_location, reading_ts, {VALUES_SQL}, created_at
    FROM sensor_logs JOIN (SELECT * EXCLUDE (status, created_at) FROM devices) USING (device_id)"""


def daily_stats_view_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the daily stats view from the stored statistics of registered devices and return it."""
    warehouse = create_warehouse(spark)
    devices_df = read_table(spark, folder, DEVICES)
    read_model_sync.sync_daily_view(
        warehouse, read_table(spark, folder, DAILY_STATS), devices_df, NOW
    )
    return _cast_to_stored_precision(warehouse.read(DAILY_STATS_VIEW))


DAILY_STATS_VIEW_SYNC_SQL = f"""
    SELECT device_id, stat_date, stat_id, device_name, device_type, {expand_template("@", VIEW_STATISTIC_NAMES)}, record_count,
           s.created_at, {NOW_SQL} AS updated_at
    FROM daily_stats s JOIN devices USING (device_id)"""


def daily_view_via_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a new consumer's daily stats view using only the published device and statistics events."""
    topics = create_topics(spark)
    warehouse = create_warehouse(spark)
    publish_entities(create_warehouse(spark, folder, DEVICES, DAILY_STATS), topics, NOW)
    events_df = open_envelopes(topics.subscribe(spark, *EVENT_TOPICS))
    start_read_models(
        events_df, warehouse, [DAILY_STATS_VIEW], RUN_ONCE_SCHEDULE
    ).awaitTermination()
    return _cast_to_stored_precision(
        warehouse.read(DAILY_STATS_VIEW).drop("created_at", "updated_at")
    )


DAILY_VIEW_VIA_TOPICS_SQL = f"""
    SELECT device_id, stat_date, stat_id, device_name, device_type, {expand_template("@", VIEW_STATISTIC_NAMES)}, record_count
    FROM daily_stats LEFT JOIN devices USING (device_id) WHERE device_id <> ''"""


def alert_view_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the alert view from the first valid event per alert, using the same consumer as the other read models."""
    return _run_read_model_stream(spark, folder, ALERT_VIEW).read(ALERT_VIEW)


ALERT_VIEW_STREAM_SQL = f"""
    SELECT {json_integer_sql("alert_id")} AS alert_id, event_seq,
           {expand_template(json_string_sql("@") + " AS @", ("device_id", "alert_type", "severity"))},
           {json_string_sql("message")} AS alert_message,
           {expand_template(f"try_cast(({json_number_sql('@')})::VARCHAR AS DECIMAL(10, 2)) AS @",
                 ("threshold_value", "actual_value"))},
           coalesce(try_cast({json_string_sql("timestamp")} AS TIMESTAMP), event_ts) AS alert_ts,
           {expand_template("coalesce((doc -> '$.@') = 'true', false) AS @", ("acknowledged", "resolved"))}
    FROM (SELECT *, {json_object_sql("event_data")} AS doc {_DEDUPLICATED_EVENTS_SQL})
    WHERE event_type = 'alert.created' AND alert_id NOTNULL AND device_id <> '' AND (alert_type || severity) NOTNULL
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY event_seq) = 1"""
