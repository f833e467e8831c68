"""Streaming jobs that fan out live events to connected viewers and buffer them for later replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from sensorloom.operators import live_feed
from sensorloom.scratch import kept_as_parquet, materialize
from sensorloom.sources.layout import DayRange, count_rows_per_partition
from sensorloom.sources.topics import Topics
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.runner import MicroBatch, Schedule, start_job
from sensorloom.tables import EVENT_BUFFER, VIEWER_STINTS

FANOUT_JOB = "fanout"


def start_fanout(
    events: DataFrame,
    actions: DataFrame,
    feed: Topics,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Publish each event to ``feed`` once per connection subscribed to its device at event time, keyed by connection.

    ``actions`` is the stream of viewer actions. Each micro-batch first merges its actions into the stored subscription
    intervals, reading only those still open at its earliest action or event. Spark's state store tracks which events
    have been routed. ``warehouse.progress(FANOUT_JOB)`` counts the events dropped because they have no device id.
    """
    is_event = col("event_seq").isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        transaction = batch.transaction
        with kept_as_parquet(batch.rows) as batch_df:
            min_action_ts, min_event_ts, max_event_ts, routed_count, event_count = (
                batch_df.select(
                    F.min("acted_at"),
                    F.min("event_ts"),
                    F.max("event_ts"),
                    count_if(is_event & col("device_id").isNotNull()),
                    count_if(is_event),
                ).first()
            )
            if min_action_ts is not None:
                transaction.rewrite(
                    VIEWER_STINTS,
                    lambda existing: live_feed.merge_subscription_intervals(
                        existing, batch_df.filter(~is_event), min_action_ts
                    ),
                    DayRange(min_action_ts.date()),
                )
            if routed_count:
                intervals = transaction.read(
                    VIEWER_STINTS, DayRange(min_event_ts.date())
                )
                deliveries = live_feed.deliveries(
                    batch_df.filter(is_event), intervals, min_event_ts, max_event_ts
                )
                batch.send(feed, live_feed.deliveries_to_records(deliveries))
        batch.count(
            {
                "routed": routed_count,
                "dropped_without_device": event_count - routed_count,
            }
        )

    device_events = live_feed.with_event_device_id(events)
    events_and_actions = device_events.unionByName(
        live_feed.filter_connection_actions(actions), allowMissingColumns=True
    )
    return start_job(FANOUT_JOB, events_and_actions, warehouse, process_batch, schedule)


def start_event_buffer(
    events: DataFrame,
    warehouse: Warehouse,
    size: int = live_feed.BUFFER_SIZE,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Keep the last ``size`` events received per device in ``event_buffer``, rewriting only the affected buckets."""

    def process_batch(batch: MicroBatch) -> None:
        device_events = materialize(
            live_feed.with_event_device_id(batch.rows).dropna(subset="device_id")
        )
        buckets = count_rows_per_partition(device_events, EVENT_BUFFER)
        batch.transaction.rewrite(
            EVENT_BUFFER,
            lambda existing: live_feed.update_event_buffer(
                existing, device_events, size
            ),
            buckets,
        )

    return start_job("event_buffer", events, warehouse, process_batch, schedule)
