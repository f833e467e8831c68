"""Outbox pattern: change events are stored with the change that caused them and published later."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    nullifzero,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from sensorloom.functions.ids import stable_uuid
from sensorloom.functions.json_objects import (
    MEMBERS_COLUMN,
    JsonMember,
    to_json_object,
    with_json_members,
)
from sensorloom.functions.text import null_if_empty
from sensorloom.functions.times import at, iso_text
from sensorloom.operators.keyed import top_n_per_key, top_n
from sensorloom.operators.readings import build_reading_json_fields

RETRY_LIMIT = 3
SERVICE_NAME = "processing-service"
EVENT_VERSION = "1.0"


def log_events(logs: DataFrame, now: datetime) -> DataFrame:
    """Build one unpublished ``log.created`` event per reading, with deterministic IDs derived from ``log_id``."""
    log_id = col("log_id")
    return _build_outbox_events(
        logs, "log.created", "log", log_id, log_id, build_reading_json_fields(), at(now)
    )


def build_device_events(upserts: DataFrame) -> DataFrame:
    """One unpublished ``device.created`` event per accepted upsert request, dated like the request."""
    payload = {
        **{name: col(name) for name in ("device_id", "device_name", "device_type")},
        "location": col("device_location"),
        "status": col("status"),
        "created_at": iso_text(col("requested_at")),
    }
    device_id = col("device_id")
    request_id = col("request_id")
    return _build_outbox_events(
        upserts,
        "device.created",
        "device",
        device_id,
        request_id,
        payload,
        col("requested_at"),
    )


def find_logs_without_event(logs: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return the readings that have no ``log.created`` event in the outbox, published or not."""
    outbox_log_ids = (
        outbox.filter(col("event_type") == "log.created")
        .select("aggregate_id")
        .distinct()
    )
    return logs.join(
        outbox_log_ids, col("log_id").cast("string") == col("aggregate_id"), "left_anti"
    )


def is_pending(retry_limit: int = RETRY_LIMIT) -> Column:
    """Check whether an event is unpublished with retries left. Null inputs can yield null, which filters drop."""
    return (col("published") == lit(False)) & (col("retry_count") < retry_limit)


def get_pending_batch(
    outbox: DataFrame, size: int = 100, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Return the oldest ``size`` pending events, numbered in ``queue_no``."""
    order = [asc_nulls_last("created_at"), "event_id"]
    return top_n(
        outbox.filter(is_pending(retry_limit)), order, size, "queue_no"
    ).select(
        "queue_no",
        "event_id",
        "event_type",
        "aggregate_type",
        "aggregate_id",
        "payload",
        "created_at",
        "retry_count",
    )


def summarize_backlog(outbox: DataFrame, retry_limit: int = RETRY_LIMIT) -> DataFrame:
    """Count published, pending and stuck events per event type. No relay will pick up a stuck event."""
    published = col("published").eqNullSafe(True)
    pending = is_pending(retry_limit).eqNullSafe(True)
    return outbox.groupBy("event_type").agg(
        count_if(published).alias("published_count"),
        count_if(pending).alias("waiting_count"),
        count_if(~published & ~pending).alias("stuck_count"),
        F.min(when(pending, col("created_at"))).alias("oldest_waiting_at"),
    )


def with_correlation_id(outbox: DataFrame) -> DataFrame:
    """Extract ``correlation_id`` from the event metadata; null unless it is a non-empty string."""
    parsed = with_json_members(outbox, col("metadata"), ["correlation_id"])
    return parsed.withColumn(
        "correlation_id", null_if_empty(JsonMember("correlation_id").string)
    ).drop(MEMBERS_COLUMN)


def get_state_after_send(send_results: DataFrame) -> DataFrame:
    """Return each event's new delivery state from its send result: ``sent_at``, ``succeeded`` and ``error_text``."""
    succeeded = col("succeeded")
    return send_results.select(
        "event_id",
        "created_at",
        succeeded.alias("published"),
        when(succeeded, col("sent_at")).alias("published_at"),
        (col("retry_count") + (~succeeded).cast("int")).alias("retry_count"),
        when(succeeded, col("last_error"))
        .otherwise(col("error_text"))
        .alias("last_error"),
    )


def compute_delivery_updates(
    outbox: DataFrame, attempts: DataFrame, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Compute the new delivery state of each pending event that has send attempts.

    Attempts are applied in order until one succeeds or the failures reach the retry limit, so only
    the first few attempts of each event are needed.
    """
    pending = outbox.filter(is_pending(retry_limit))
    max_attempts = retry_limit - (pending.select(F.min("retry_count")).first()[0] or 0)
    attempted = pending.join(
        collect_attempt_histories(attempts, "event_id", max(max_attempts, 1)),
        "event_id",
    )

    allowed_attempts = F.slice("history", 1, retry_limit - col("retry_count"))
    with_failures = attempted.withColumn("history", allowed_attempts).withColumn(
        "failures", count_leading_failures()
    )
    failures = col("failures")
    first_success = get("history", failures)
    return with_failures.select(
        "event_id",
        "created_at",
        first_success.isNotNull().alias("published"),
        coalesce(first_success["attempted_at"], "published_at").alias("published_at"),
        (col("retry_count") + failures).alias("retry_count"),
        when(failures > 0, get("history", failures - 1)["error_text"])
        .otherwise(col("last_error"))
        .alias("last_error"),
    )


def collect_attempt_histories(
    attempts: DataFrame, key: str, max_attempts: int
) -> DataFrame:
    """Deduplicate send attempts and collect the first ``max_attempts`` per ``key`` into a ``history`` array."""
    fields = ("attempted_at", "attempt_id", "succeeded", "error_text")
    deduplicated = attempts.filter(col(key).isNotNull()).select(key, *fields).distinct()
    earliest = top_n_per_key(
        deduplicated, [key], ["attempted_at", "attempt_id"], max_attempts, "_place"
    )
    return earliest.groupBy(key).agg(
        sort_array(collect_list(struct(*fields))).alias("history")
    )


def count_leading_failures() -> Column:
    """Count the attempts in ``history`` before the first success."""
    first_success = nullifzero(array_position("history.succeeded", True))
    return coalesce(first_success - 1, F.size("history")).cast("int")


def audit_deliveries(outbox: DataFrame, events: DataFrame) -> DataFrame:
    """Report how many times each published event reached the consumer, matching on correlation ID."""
    received = events.select(
        col("metadata.correlation_id").alias("correlation_id"), "event_id", "event_seq"
    )
    envelopes = (
        received.distinct()
        .groupBy("correlation_id", "event_id")
        .agg(count("*").alias("deliveries"), F.min("event_seq").alias("first_seq"))
    )
    delivery_stats = envelopes.groupBy("correlation_id").agg(
        F.sum("deliveries").alias("delivery_count"),
        count("*").alias("envelope_count"),
        F.min("first_seq").alias("first_seq"),
    )
    published = with_correlation_id(outbox.filter("published"))
    finding = (
        when(col("correlation_id").isNull(), "untraceable")
        .when(col("first_seq").isNull(), "lost")
        .when(col("envelope_count") > 1, "republished")
        .when(col("delivery_count") > 1, "redelivered")
        .otherwise("once")
    )
    return published.join(delivery_stats, "correlation_id", "left").select(
        col("event_id").alias("outbox_id"),
        "event_type",
        zeroifnull("delivery_count").alias("delivery_count"),
        zeroifnull("envelope_count").alias("envelope_count"),
        "first_seq",
        finding.alias("finding"),
    )


def _build_outbox_events(
    df: DataFrame,
    event_type: str,
    aggregate_type: str,
    aggregate_id: Column,
    source_id: Column,
    payload: Mapping[str, Column],
    created_at: Column,
) -> DataFrame:
    metadata = {
        "version": lit(EVENT_VERSION),
        "correlation_id": stable_uuid(f"correlation of {event_type}", source_id),
        "service": lit(SERVICE_NAME),
    }
    return df.select(
        stable_uuid(event_type, source_id).alias("event_id"),
        lit(event_type).alias("event_type"),
        lit(aggregate_type).alias("aggregate_type"),
        aggregate_id.cast("string").alias("aggregate_id"),
        to_json_object(payload).alias("payload"),
        to_json_object(metadata).alias("metadata"),
        created_at.alias("created_at"),
        lit(None).cast("timestamp_ntz").alias("published_at"),
        lit(False).alias("published"),
        lit(0).alias("retry_count"),
        lit(None).cast("string").alias("last_error"),
    )
