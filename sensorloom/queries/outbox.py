"""Queries for publishing change events: the outbox, its relay and the delivery audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, get_json_object, lit

from sensorloom.operators import outbox
from sensorloom.plans.outbox import (
    apply_send_results,
    backfill_log_events,
    publish_entities,
    relay,
)
from sensorloom.queries.export import NOW, create_topics, create_warehouse
from sensorloom.queries.sql_parts import NOW_SQL, json_object_sql, json_string_sql
from sensorloom.sources.parquet import read_table
from sensorloom.tables import (
    ALERTS,
    DAILY_STATS,
    DEVICES,
    DOMAIN_EVENTS,
    OUTBOX_EVENTS,
    SEND_ATTEMPTS,
    SENSOR_LOGS,
)

_CORRELATED_EVENTS_CTE = f"""traced AS (
    SELECT *, nullif({json_string_sql("correlation_id")}, '') AS correlation_id
    FROM (SELECT *, {json_object_sql("metadata")} AS doc FROM outbox_events))"""


def outbox_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the outbox and return the records published to its topics."""
    warehouse = create_warehouse(spark, folder, OUTBOX_EVENTS)
    topics = create_topics(spark)
    relay(warehouse, topics, NOW)
    published_records = topics.read(spark).withColumn(
        "event_id", get_json_object("value", "$.event_id")
    )
    records_with_metadata = published_records.join(
        warehouse.read(OUTBOX_EVENTS).select("event_id", "metadata"), "event_id"
    )
    return outbox.with_correlation_id(records_with_metadata).select(
        col("event_id").alias("outbox_id"),
        "topic",
        col("key").alias("record_key"),
        col("correlation_id").alias("kept_correlation_id"),
        col("value").alias("record_value"),
    )


OUTBOX_RELAY_SQL = f"""
    WITH {_CORRELATED_EVENTS_CTE}
    SELECT event_id AS outbox_id, 'processing.' || event_type AS topic, aggregate_id AS record_key,
           correlation_id AS kept_correlation_id
    FROM traced WHERE NOT published AND retry_count < 3"""


def outbox_event_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing ``log.created`` events for stored readings and return the new events."""
    new_events = backfill_log_events(
        create_warehouse(spark, folder, SENSOR_LOGS, OUTBOX_EVENTS), NOW
    )
    return new_events.select(
        "aggregate_id",
        "event_id",
        "event_type",
        "aggregate_type",
        get_json_object("payload", "$.timestamp").alias("time_text"),
        "payload",
        "metadata",
        "published",
        "retry_count",
        "created_at",
    )


OUTBOX_EVENT_BACKFILL_SQL = f"""
    SELECT log_id::VARCHAR AS aggregate_id, 'log.created' AS event_type, 'log' AS aggregate_type,
           replace(strftime(reading_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text,
           false AS published, 0 AS retry_count, {NOW_SQL} AS created_at
    FROM sensor_logs
    WHERE log_id::VARCHAR NOT IN (SELECT o.aggregate_id FROM outbox_events o WHERE o.event_type = 'log.created')"""


def outbox_pending_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 oldest pending outbox events."""
    return outbox.get_pending_batch(read_table(spark, folder, OUTBOX_EVENTS))


OUTBOX_PENDING_BATCH_SQL = """
    SELECT (row_number() OVER (ORDER BY created_at NULLS LAST, event_id))::INT AS queue_no,
           event_id, event_type, aggregate_type, aggregate_id, payload, created_at, retry_count
    FROM outbox_events WHERE NOT published AND retry_count < 3 QUALIFY queue_no <= 100"""


def outbox_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count published, pending and stuck events per type, with the creation time of the oldest pending event."""
    return outbox.summarize_backlog(read_table(spark, folder, OUTBOX_EVENTS))


OUTBOX_BACKLOG_SQL = """
    SELECT event_type, count(*) FILTER (published) AS published_count,
           count(*) FILTER (NOT published AND retry_count < 3) AS waiting_count,
           count(*) - published_count - waiting_count AS stuck_count,
           min(created_at) FILTER (NOT published AND retry_count < 3) AS oldest_waiting_at
    FROM outbox_events GROUP BY event_type"""


def outbox_apply_results(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the send attempt results to the outbox and return each event's delivery state."""
    warehouse = create_warehouse(spark, folder, OUTBOX_EVENTS)
    apply_send_results(warehouse, read_table(spark, folder, SEND_ATTEMPTS))
    is_pending = coalesce(outbox.is_pending(), lit(False)).alias("waiting")
    state_columns = ("published", "published_at", "retry_count", "last_error")
    return warehouse.read(OUTBOX_EVENTS).select("event_id", *state_columns, is_pending)


OUTBOX_APPLY_RESULTS_SQL = """
    WITH applied AS (
        SELECT a.*, row_number() OVER tries AS try_no
        FROM (SELECT DISTINCT * FROM send_attempts) a JOIN outbox_events o USING (event_id) WHERE NOT published
        WINDOW tries AS (PARTITION BY event_id ORDER BY attempted_at, attempt_id)
        QUALIFY retry_count + try_no <= 3 AND sum(succeeded::INT) OVER tries = succeeded::INT),
    results AS (
        SELECT event_id, max(attempted_at) FILTER (succeeded) AS sent_at, count(*) FILTER (NOT succeeded) AS failures,
               last(error_text ORDER BY try_no) FILTER (NOT succeeded) AS error_text
        FROM applied GROUP BY ALL)
    SELECT *, coalesce(NOT published AND retry_count < 3, false) AS waiting
    FROM (SELECT event_id, if(sent_at IS NULL, published, true) AS published,
                 coalesce(sent_at, published_at) AS published_at,
                 (retry_count + coalesce(failures, 0))::INT AS retry_count,
                 if(failures > 0, error_text, last_error) AS last_error
          FROM outbox_events LEFT JOIN results USING (event_id))"""


def entity_event_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish events for the stored devices, daily statistics and alerts, and return their envelopes."""
    topics = create_topics(spark)
    publish_entities(
        create_warehouse(spark, folder, DEVICES, DAILY_STATS, ALERTS), topics, NOW
    )
    parsed_envelope = from_json(
        "value",
        "event_type string, aggregate_type string, data struct<device_id: string>",
    )
    return (
        topics.read(spark)
        .withColumn("opened", parsed_envelope)
        .select(
            "opened.event_type",
            col("key").alias("aggregate_id"),
            "opened.aggregate_type",
            "opened.data.device_id",
            "topic",
            col("value").alias("envelope"),
        )
    )


ENTITY_EVENT_ENVELOPES_SQL = """
    SELECT *, 'processing.' || event_type AS topic
    FROM (SELECT 'device.created' AS event_type, device_id AS aggregate_id, 'device' AS aggregate_type, device_id
          FROM devices
          UNION ALL SELECT 'device.updated', device_id, 'device', device_id FROM devices WHERE updated_at > created_at
          UNION ALL SELECT 'stats.updated', stat_id::VARCHAR, 'daily_stats', device_id FROM daily_stats
          UNION ALL SELECT 'alert.created', alert_id::VARCHAR, 'alert', device_id FROM alerts)"""


def event_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each published event was delivered exactly once, lost or duplicated."""
    return outbox.audit_deliveries(
        read_table(spark, folder, OUTBOX_EVENTS),
        read_table(spark, folder, DOMAIN_EVENTS),
    )


EVENT_DELIVERY_AUDIT_SQL = f"""
    WITH {_CORRELATED_EVENTS_CTE}
    SELECT o.event_id AS outbox_id, o.event_type, count(DISTINCT event_seq) AS delivery_count,
           count(DISTINCT e.event_id) AS envelope_count, min(event_seq) AS first_seq,
           CASE WHEN o.correlation_id IS NULL THEN 'untraceable' WHEN delivery_count = 0 THEN 'lost'
                WHEN envelope_count > 1 THEN 'republished' WHEN delivery_count > 1 THEN 'redelivered'
                ELSE 'once' END AS finding
    FROM traced o LEFT JOIN domain_events e ON e.metadata.correlation_id = o.correlation_id
    WHERE published GROUP BY o.event_id, o.event_type, o.correlation_id"""
