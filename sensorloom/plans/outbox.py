"""Batch jobs that populate the transactional outbox and publish its events.

Topic writes cannot be part of a warehouse transaction, so publishing takes three steps: assign sequence
numbers and persist the relay batch, send it, then record the results. A run that finds an unfinished batch
resends it first. Delivery is at least once, and a resent event keeps its ID and sequence number.
"""

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sensorloom.functions.numbers import parse_integer
from sensorloom.operators import envelopes, outbox
from sensorloom.operators.keyed import count_by_label, anti_join_monotonic, upsert
from sensorloom.operators.ordered import with_global_row_number
from sensorloom.scratch import materialize
from sensorloom.sources.layout import count_rows_per_partition
from sensorloom.sources.topics import Topics, with_send_results
from sensorloom.sources.warehouse import Transaction, Warehouse
from sensorloom.tables import (
    ALERTS,
    DAILY_STATS,
    DEVICES,
    HANDLED_ATTEMPTS,
    OUTBOX_EVENTS,
    REFUSED_RECORDS,
    RELAY_BATCH,
    SENSOR_LOGS,
)

log = logging.getLogger(__name__)

RELAY_JOB = "relay"


def relay(
    warehouse: Warehouse,
    topics: Topics,
    now: datetime,
    retry_limit: int = outbox.RETRY_LIMIT,
) -> dict[str, int]:
    """Publish pending events, oldest first, to the topic for their type. Return ``sent`` and ``given_up`` counts.

    A failed event does not block the others. The failure is recorded in the outbox and the event is retried in
    the next pass, until its ``retry_count`` reaches the limit.
    """
    outcome_counts, has_pending = _finish_batch(warehouse, topics, retry_limit), True
    while has_pending:
        with warehouse.transaction() as transaction:
            pending = transaction.read(OUTBOX_EVENTS).filter(
                outbox.is_pending(retry_limit)
            )
            # Readings written together share a timestamp, so break ties by log ID.
            created_at, log_id = col("created_at"), parse_integer(col("aggregate_id"))
            sort_keys = [created_at.isNull(), created_at, log_id, col("event_id")]
            sequenced = with_global_row_number(
                pending, sort_keys, "seq", after=_get_last_seq(transaction)
            )
            _begin_batch(
                transaction,
                envelopes.wrap_in_envelope(envelopes.outbox_to_changes(sequenced), now),
            )
        batch_counts = _finish_batch(warehouse, topics, retry_limit)
        outcome_counts, has_pending = (
            outcome_counts + batch_counts,
            batch_counts["waiting"] > 0,
        )
    report = {outcome: outcome_counts[outcome] for outcome in ("sent", "given_up")}
    log.info("Relayed events: %s", report)
    return report


def publish_entities(warehouse: Warehouse, topics: Topics, now: datetime) -> int:
    """Publish the stored devices, statistics and alerts as change events. Return the number sent.

    Devices are published first so that consumers see them before their statistics. Events that fail to
    send are written to ``refused_records``.
    """
    sent_count = _finish_batch(warehouse, topics)["sent"]
    with warehouse.transaction() as transaction:
        changes = envelopes.entities_to_changes(
            *map(transaction.read, (DEVICES, DAILY_STATS, ALERTS))
        )
        sort_keys = [
            col("aggregate_type") != "device",
            col("event_type"),
            col("aggregate_id"),
        ]
        sequenced = with_global_row_number(
            changes, sort_keys, "seq", after=_get_last_seq(transaction)
        )
        _begin_batch(transaction, envelopes.wrap_in_envelope(sequenced, now))
    sent_count += _finish_batch(warehouse, topics)["sent"]
    log.info("Published %d entity events.", sent_count)
    return sent_count


def backfill_log_events(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Append a ``log.created`` event for each stored reading that lacks one, and return the new events."""
    with warehouse.transaction() as transaction:
        logs_without_event = outbox.find_logs_without_event(
            transaction.read(SENSOR_LOGS), transaction.read(OUTBOX_EVENTS)
        )
        transaction.append(
            OUTBOX_EVENTS, outbox.log_events(logs_without_event, now), regroup=False
        )
    return transaction.written(OUTBOX_EVENTS)


def apply_send_results(
    warehouse: Warehouse, attempts: DataFrame, retry_limit: int = outbox.RETRY_LIMIT
) -> int:
    """Apply unprocessed send attempts to the outbox. Return the number of events updated."""
    with warehouse.transaction() as transaction:
        event_attempts = attempts.filter(col("event_id").isNotNull())
        pending = anti_join_monotonic(
            event_attempts, transaction.read(HANDLED_ATTEMPTS), "attempt_id"
        )
        updates = materialize(
            outbox.compute_delivery_updates(
                transaction.read(OUTBOX_EVENTS), pending, retry_limit
            )
        )
        updated_count = _update_events(transaction, updates)
        transaction.append(HANDLED_ATTEMPTS, pending.select("attempt_id").distinct())
    log.info("Send results changed %d events.", updated_count)
    return updated_count


def _get_last_seq(transaction: Transaction) -> int:
    return transaction.counter(RELAY_JOB, "numbered")


def _begin_batch(transaction: Transaction, records: DataFrame) -> None:
    transaction.count(
        RELAY_JOB, {"numbered": transaction.replace(RELAY_BATCH, records).count()}
    )


def _finish_batch(
    warehouse: Warehouse, topics: Topics, retry_limit: int = outbox.RETRY_LIMIT
) -> Counter:
    """Send the persisted batch if it is unfinished. Return ``sent``, ``waiting`` and ``given_up`` counts."""
    with warehouse.transaction() as transaction:
        batch_size = _get_last_seq(transaction) - transaction.counter(
            RELAY_JOB, "offered"
        )
        if not batch_size:
            return Counter()
        batch = transaction.read(RELAY_BATCH)
        failed_records = topics.send(
            batch, warehouse.send_label(RELAY_JOB, _get_last_seq(transaction))
        )
        send_results, outcome_counts = with_send_results(
            batch, failed_records
        ), Counter(sent=batch_size)
        if failed_records is not None:
            send_results = materialize(send_results)
            is_retryable = col("from_outbox") & (col("retry_count") < retry_limit - 1)
            outcome = (
                when(col("succeeded"), "sent")
                .when(is_retryable, "waiting")
                .otherwise("given_up")
            )
            outcome_counts = Counter(count_by_label(send_results, outcome))
            if outcome_counts["given_up"]:
                transaction.append(
                    REFUSED_RECORDS, send_results.filter(outcome == "given_up")
                )
        _update_events(
            transaction, outbox.get_state_after_send(send_results.filter("from_outbox"))
        )
        transaction.count(
            RELAY_JOB, {"offered": batch_size, "sent": outcome_counts["sent"]}
        )
    return outcome_counts


def _update_events(transaction: Transaction, updates: DataFrame) -> int:
    partition_counts = count_rows_per_partition(updates, OUTBOX_EVENTS)
    if partition_counts:
        transaction.rewrite(
            OUTBOX_EVENTS,
            lambda existing: upsert(existing, updates, ["event_id"]),
            partition_counts,
        )
    return sum(partition_counts.values())
