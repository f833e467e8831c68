"""Pipelines that run several jobs sequentially as one task.

Each job processes the available input and checkpoints its own progress, so an interrupted pipeline can simply
be rerun. The returned counts are cumulative since the pipeline's first run.
"""

from pyspark.sql import DataFrame

from sensorloom.clock import Clock, utc_now
from sensorloom.operators.envelopes import open_envelopes
from sensorloom.operators.events import EVENT_TOPICS
from sensorloom.operators.live_feed import LIVE_CHANNEL, readings_from_frames
from sensorloom.plans.outbox import RELAY_JOB, relay
from sensorloom.plans.read_model_sync import initial_sync
from sensorloom.sources.parquet import ParquetSource
from sensorloom.sources.topics import Topics
from sensorloom.sources.uploads import Uploads
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming import reading_stats
from sensorloom.streaming.ingest import END_TO_END_JOB, RegistryLoader, start_end_to_end
from sensorloom.streaming.read_models import READ_MODELS_JOB, start_read_models
from sensorloom.streaming.runner import Schedule
from sensorloom.streaming.uploads import start_bulk_publish
from sensorloom.tables import DAILY_STATS, DEVICES, SENSOR_LOGS, SENSOR_MESSAGES

_IMPORT_PUBLISH_JOB = "import_publish"
_IMPORT_STORE_JOB = "import_store"
_READ_SIDE_JOB = "read_side"


def import_bulk(
    uploads: Uploads,
    warehouse: Warehouse,
    time_column: str | None = None,
    clock: Clock = utc_now,
) -> dict[str, int]:
    """Publish, store and roll up the rows of bulk files. Every published row is either stored or rejected."""
    run_once = Schedule(clock=clock)
    landing_path = (warehouse.root / "_uploads/landing").path
    start_bulk_publish(
        uploads, landing_path, warehouse, time_column, run_once, _IMPORT_PUBLISH_JOB
    ).awaitTermination()
    messages = ParquetSource(landing_path, uploads.files_per_batch).stream(
        warehouse.spark, SENSOR_MESSAGES
    )
    query = start_end_to_end(
        messages,
        lambda: warehouse.read(DEVICES),
        warehouse,
        schedule=run_once,
        job=_IMPORT_STORE_JOB,
    )
    query.awaitTermination()
    publish_counts = warehouse.progress(_IMPORT_PUBLISH_JOB)
    ingest_counts = warehouse.progress(_IMPORT_STORE_JOB)
    return {
        **{
            name: publish_counts.get(name, 0) for name in ("refused_files", "published")
        },
        "stored": ingest_counts.pop("stored", 0),
        "rejected": sum(ingest_counts.values()),
    }


def monitor_fleet(
    messages: DataFrame,
    registry: RegistryLoader,
    alert_rules: DataFrame,
    warehouse: Warehouse,
    feed: Topics,
    clock: Clock = utc_now,
) -> dict[str, int]:
    """Ingest the messages, then update alerts, device state and sliding-window statistics from the live ``feed``."""
    run_once = Schedule(clock=clock)
    start_end_to_end(
        messages, registry, warehouse, schedule=run_once, feed=feed
    ).awaitTermination()
    readings = readings_from_frames(feed.subscribe(warehouse.spark, LIVE_CHANNEL))
    reading_stats.start_threshold_alerts(
        readings, alert_rules, warehouse, run_once
    ).awaitTermination()
    reading_stats.start_device_state(readings, warehouse, run_once).awaitTermination()
    reading_stats.start_sliding_stats(
        readings, warehouse, schedule=run_once
    ).awaitTermination()
    return warehouse.progress(END_TO_END_JOB)


def serve_read_side(
    messages: DataFrame,
    write_store: Warehouse,
    topics: Topics,
    read_store: Warehouse,
    clock: Clock = utc_now,
) -> dict[str, int]:
    """Backfill the read models from ``write_store`` on the first run, then update them via outbox, relay and topics."""
    run_once = Schedule(clock=clock)
    if not read_store.progress(_READ_SIDE_JOB):
        initial_sync(
            read_store,
            *map(write_store.read, (DEVICES, SENSOR_LOGS, DAILY_STATS)),
            clock()
        )
        with read_store.transaction() as transaction:
            transaction.count(_READ_SIDE_JOB, {"syncs": 1})
    start_end_to_end(
        messages, lambda: write_store.read(DEVICES), write_store, schedule=run_once
    ).awaitTermination()
    relay(write_store, topics, clock())
    events = open_envelopes(topics.subscribe(read_store.spark, *EVENT_TOPICS))
    start_read_models(events, read_store, schedule=run_once).awaitTermination()
    return {
        "new_readings": write_store.progress(END_TO_END_JOB).get("stored", 0),
        "published_events": write_store.progress(RELAY_JOB).get("sent", 0),
        "applied_events": read_store.progress(READ_MODELS_JOB).get("applied", 0),
    }
