"""Batch jobs over a stored history of change events."""

from pyspark.sql import DataFrame

from sensorloom.operators import read_models
from sensorloom.operators.events import (
    DEVICE_CREATED,
    DEVICE_UPDATED,
    EVENT_KINDS,
    count_unhandled_events,
    build_event_routes,
    parse_events,
)
from sensorloom.operators.keyed import first_per_key, upsert
from sensorloom.scratch import materialize
from sensorloom.sources.warehouse import Warehouse
from sensorloom.tables import DEVICE_ATTRIBUTES, DEVICE_SUMMARY, IGNORED_EVENT_COUNTS

DEVICE_EVENT_COLUMNS = (
    "device_id",
    *DEVICE_ATTRIBUTES,
    "created_at",
    "updated_at",
    "update_count",
)


def dispatch(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Rebuild one typed table per event type and the counts of unknown types. Return each event's route."""
    distinct_events = events.select(
        "event_seq", "event_id", "event_type", "event_ts", "event_data"
    ).distinct()
    parsed_events = materialize(parse_events(distinct_events))
    with warehouse.transaction() as transaction:
        for kind in EVENT_KINDS:
            transaction.replace(kind.table, parsed_events.filter(kind.matches))
        transaction.replace(IGNORED_EVENT_COUNTS, count_unhandled_events(events))
    return build_event_routes(parsed_events)


def replay_device_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Replay all device events into the device summary, preserving the columns derived from readings."""
    deduplicated_events = first_per_key(events, ["event_id"], ["event_seq"])
    parsed_events = materialize(
        parse_events(deduplicated_events, [DEVICE_CREATED, DEVICE_UPDATED])
    )
    empty_summary = DEVICE_SUMMARY.empty(warehouse.spark)
    replayed = read_models.apply_device_changes(
        empty_summary, read_models.device_changes(parsed_events, empty_summary)
    )
    attributes = replayed.select(*DEVICE_EVENT_COLUMNS, "total_logs_count")
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            DEVICE_SUMMARY,
            lambda summary: upsert(
                summary, attributes, ["device_id"], keep=["total_logs_count"]
            ),
        )
    return warehouse.read(DEVICE_SUMMARY)
