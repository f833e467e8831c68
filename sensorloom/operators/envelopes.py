"""Serialize change events into envelopes and deserialize them on the consumer side."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline_outer,
    lit,
    overlay,
    when,
)

from sensorloom.functions.ids import stable_uuid
from sensorloom.functions.json_objects import is_json, json_struct, to_json_object
from sensorloom.functions.times import at, iso_text, parse_iso_time
from sensorloom.operators.keyed import union_all
from sensorloom.operators.outbox import EVENT_VERSION, SERVICE_NAME, with_correlation_id
from sensorloom.tables import DOMAIN_EVENTS, TIME

EVENT_TOPIC_PREFIX = "processing."
SCHEMA_VERSION = "1.0.0"

# Column name to JSON field name, for columns that are renamed in the event payload.
JSON_FIELD_NAMES = {
    "device_location": "location",
    "stat_date": "date",
    "alert_message": "message",
    "alert_ts": "timestamp",
    "reading_ts": "timestamp",
}


def outbox_to_changes(outbox: DataFrame) -> DataFrame:
    """Prepare outbox rows for ``wrap_in_envelope``. Event ids are preserved so resends can be deduplicated."""
    data = when(is_json(col("payload")), col("payload"))
    return with_correlation_id(outbox).withColumns(
        {"data": data, "from_outbox": lit(True)}
    )


def entities_to_changes(
    devices: DataFrame, stats: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Convert stored devices, statistics and alerts to change rows for ``wrap_in_envelope``."""
    updated_devices = devices.filter(col("updated_at") > col("created_at"))
    return union_all(
        _rows_to_changes(devices, "device.created", "device", "device_id"),
        _rows_to_changes(updated_devices, "device.updated", "device", "device_id"),
        _rows_to_changes(stats, "stats.updated", "daily_stats", "stat_id"),
        _rows_to_changes(alerts, "alert.created", "alert", "alert_id"),
    )


def wrap_in_envelope(changes: DataFrame, now: datetime) -> DataFrame:
    """Add ``topic``, ``key`` and ``sent_at`` to each change, and its serialized envelope as ``value``.

    ``data`` is already JSON text and is embedded verbatim to preserve numeric precision.
    """
    correlation_id = coalesce(
        "correlation_id", stable_uuid("correlation", col("event_id"))
    )
    metadata = {
        "version": lit(EVENT_VERSION),
        "correlation_id": correlation_id,
        "schema_version": lit(SCHEMA_VERSION),
    }
    header = to_json_object(
        {
            **{
                name: col(name)
                for name in ("event_id", "event_type", "aggregate_type", "aggregate_id")
            },
            "timestamp": iso_text(at(now)),
            "service": lit(SERVICE_NAME),
            "metadata": json_struct(metadata),
        }
    )
    data_prefix = concat(lit('{"data":'), coalesce("data", lit("null")), lit(","))
    return changes.withColumns(
        {
            "topic": concat(lit(EVENT_TOPIC_PREFIX), "event_type"),
            "key": col("aggregate_id"),
            "value": overlay(header, data_prefix, 1, 1),
            "sent_at": at(now),
        }
    ).drop("data")


def open_envelopes(records: DataFrame) -> DataFrame:
    """Parse topic records into event stream rows. Malformed envelopes get the event type ``unreadable``."""
    fields = (
        "event_id",
        "event_type",
        "aggregate_type",
        "aggregate_id",
        "timestamp",
        "service",
        "data",
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in fields),
            f"metadata {DOMAIN_EVENTS.types['metadata']}",
        ]
    )
    parsed = records.select(
        "topic", "seq", "sent_at", inline_outer(array(from_json("value", schema)))
    )
    return parsed.select(
        col("seq").alias("event_seq"),
        coalesce("event_id", stable_uuid("record", col("topic"), col("seq"))).alias(
            "event_id"
        ),
        coalesce("event_type", lit("unreadable")).alias("event_type"),
        "aggregate_type",
        "aggregate_id",
        coalesce(parse_iso_time(col("timestamp")), "sent_at").alias("event_ts"),
        "service",
        coalesce("data", lit("null")).alias("event_data"),
        "metadata",
    )


def _rows_to_changes(
    df: DataFrame, event_type: str, aggregate_type: str, key_col: str
) -> DataFrame:
    data = to_json_object(
        {
            JSON_FIELD_NAMES.get(name, name): (
                iso_text(col(name)) if sql_type == TIME else col(name)
            )
            for name, sql_type in df.dtypes
            if name != "metadata"
        }
    )
    # Derive the event id from the content, so unchanged rows are deduplicated and changed rows are not.
    return df.withColumn("data", data).select(
        stable_uuid(event_type, col("data")).alias("event_id"),
        lit(event_type).alias("event_type"),
        lit(aggregate_type).alias("aggregate_type"),
        col(key_col).cast("string").alias("aggregate_id"),
        lit(None).cast("string").alias("correlation_id"),
        lit(None).cast(TIME).alias("created_at"),
        lit(0).alias("retry_count"),
        lit(None).cast("string").alias("last_error"),
        lit(False).alias("from_outbox"),
        "data",
    )
