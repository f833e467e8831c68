"""Queries for the live feed: subscriptions, deliveries and the latest events per device."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import live_feed
from sensorloom.queries.export import (
    RUN_ONCE_SCHEDULE,
    create_topics,
    create_warehouse,
    stream_table,
)
from sensorloom.queries.sql_parts import json_object_sql, json_string_sql
from sensorloom.sources.parquet import read_table
from sensorloom.streaming.live_feed import start_event_buffer, start_fanout
from sensorloom.tables import DOMAIN_EVENTS, EVENT_BUFFER, SENSOR_LOGS, USER_ACTIONS

log = logging.getLogger(__name__)

_DEVICE_EVENTS_CTE = f"""addressed AS (
    SELECT *, {json_string_sql("device_id")} AS device_id
    FROM (SELECT DISTINCT *, {json_object_sql("event_data")} AS doc FROM domain_events) WHERE device_id <> '')"""


def active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each connection's active device subscriptions and log the number of open connections."""
    actions = read_table(spark, folder, USER_ACTIONS)
    log.info("%d connections are open.", live_feed.count_open_connections(actions))
    return live_feed.get_active_subscriptions(actions)


ACTIVE_SUBSCRIPTIONS_SQL = """
    SELECT connection_id, device_id, min(acted_at) AS subscribed_at,
           coalesce((SELECT last(c.action_type ORDER BY c.acted_at, c.action_id) = 'connect' FROM user_actions c
                     WHERE c.connection_id = s.connection_id AND c.action_type IN ('connect', 'disconnect')),
                    false) AS is_open
    FROM user_actions s
    WHERE action_type = 'subscribe' AND connection_id IS NOT NULL AND device_id IS NOT NULL AND NOT EXISTS (
        FROM user_actions r
        WHERE r.connection_id = s.connection_id AND (r.acted_at, r.action_id) > (s.acted_at, s.action_id)
          AND (r.action_type = 'disconnect' OR (r.action_type = 'unsubscribe' AND r.device_id = s.device_id)))
    GROUP BY connection_id, device_id"""


def live_fanout_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out each event to the open connections subscribed to its device at event time and return the deliveries."""
    events, actions = (
        stream_table(spark, folder, table) for table in (DOMAIN_EVENTS, USER_ACTIONS)
    )
    topics = create_topics(spark)
    start_fanout(
        events, actions, topics, create_warehouse(spark), RUN_ONCE_SCHEDULE
    ).awaitTermination()
    columns = (
        "event_seq",
        "connection_id",
        "device_id",
        "event_id",
        "event_type",
        "event_ts",
    )
    return live_feed.deliveries_from_records(topics.read(spark)).select(*columns)


LIVE_FANOUT_STREAM_SQL = f"""
    WITH {_DEVICE_EVENTS_CTE},
    pairs AS (SELECT DISTINCT connection_id, device_id FROM user_actions WHERE action_type = 'subscribe')
    SELECT event_seq, p.connection_id, e.device_id, event_id, event_type, event_ts
    FROM addressed e JOIN pairs p USING (device_id)
    JOIN user_actions a ON a.connection_id = p.connection_id AND a.acted_at <= e.event_ts
    GROUP BY ALL
    HAVING last(action_type ORDER BY acted_at, action_id) FILTER (action_type IN ('connect', 'disconnect')) = 'connect'
       AND last(action_type ORDER BY acted_at, action_id) FILTER (action_type = 'disconnect'
               OR (action_type IN ('subscribe', 'unsubscribe') AND a.device_id = e.device_id)) = 'subscribe'"""


def event_ring_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """Run the event buffer stream and return the latest 100 events per device, by arrival order."""
    warehouse = create_warehouse(spark)
    start_event_buffer(
        stream_table(spark, folder, DOMAIN_EVENTS),
        warehouse,
        schedule=RUN_ONCE_SCHEDULE,
    ).awaitTermination()
    buffered_events = live_feed.get_buffered_events(warehouse.read(EVENT_BUFFER))
    return buffered_events.select(
        "device_id", "recency", "event_seq", "event_id", "event_type", "event_data"
    )


EVENT_RING_BUFFER_SQL = f"""
    WITH {_DEVICE_EVENTS_CTE}
    SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY event_seq DESC))::INT AS recency,
           event_seq, event_id, event_type, event_data
    FROM addressed QUALIFY recency <= 100"""


def recent_events_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's ten most recently stored readings as live feed frames."""
    return live_feed.get_recent_frames(read_table(spark, folder, SENSOR_LOGS))


RECENT_EVENTS_PER_DEVICE_SQL = """
    SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY log_id DESC))::INT AS recency,
           log_id, reading_ts, temperature, status
    FROM sensor_logs QUALIFY recency <= 10"""
