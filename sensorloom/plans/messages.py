"""Batch jobs that maintain the quarantine table and the retry queue for landed sensor messages."""

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from sensorloom.operators import gateway
from sensorloom.operators.keyed import (
    count_by_label,
    get_id_range_size,
    anti_join_monotonic,
    with_surrogate_ids,
)
from sensorloom.operators.readings import check_readings, rejected_messages
from sensorloom.operators.retries import (
    RetryPolicy,
    apply_retry_results,
    compute_retry_states,
)
from sensorloom.operators.skew import repartition_if_needed
from sensorloom.scratch import materialize
from sensorloom.sources.topics import READINGS_TOPIC, Topics, with_send_results
from sensorloom.sources.warehouse import Transaction, Warehouse
from sensorloom.tables import (
    DEAD_LETTERS,
    QUARANTINE,
    RESEND_BATCH,
    RETRY_QUEUE,
    SEND_ATTEMPTS,
)

log = logging.getLogger(__name__)

RESEND_JOB = "resend"


def quarantine_messages(
    warehouse: Warehouse, messages: DataFrame, devices: DataFrame
) -> dict[str, int]:
    """Idempotently quarantine messages that fail reading validation. Return counts by rejection reason."""
    rejected = materialize(
        rejected_messages(
            check_readings(repartition_if_needed(messages, "message_seq"), devices)
        )
    )
    with warehouse.transaction() as transaction:
        transaction.append(
            QUARANTINE,
            anti_join_monotonic(rejected, transaction.read(QUARANTINE), "message_seq"),
        )
    reason_counts = count_by_label(rejected, "reason")
    log.info("Rejected messages by reason: %s", reason_counts)
    return reason_counts


def rebuild_retry_queue(
    warehouse: Warehouse,
    messages: DataFrame,
    attempts: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Rebuild the retry queue from all send attempts and append new dead letters. Return all retry states."""
    states = materialize(compute_retry_states(messages, attempts, policy))
    pending, dead_letters = (
        states.filter(col("queue_state") == state) for state in ("pending", "dead")
    )
    with warehouse.transaction() as transaction:
        transaction.replace(RETRY_QUEUE, pending)
        transaction.append(
            DEAD_LETTERS,
            anti_join_monotonic(
                dead_letters, transaction.read(DEAD_LETTERS), "message_seq"
            ),
        )
    return states


def resend_due_messages(
    warehouse: Warehouse,
    topics: Topics,
    now: datetime,
    policy: RetryPolicy = RetryPolicy(),
) -> dict[str, int]:
    """Resend queued messages until none are due, bypassing rate limits. Return ``resent`` and ``dead`` counts.

    Due messages are first moved from the queue to a persisted batch. A run that finds an unfinished batch resends
    it under the same label, so an interruption neither loses a message nor double-counts a retry.
    """
    is_due = col("next_attempt_at") <= policy.send_time(col("next_attempt_at"), now)
    outcome_counts = Counter(resent=0, dead=0)
    while True:
        with warehouse.transaction() as transaction:
            if not transaction.has(RESEND_BATCH):
                if transaction.read(RETRY_QUEUE).filter(is_due).isEmpty():
                    log.info("Retried messages: %s", dict(outcome_counts))
                    return dict(outcome_counts)
                transaction.rewrite(
                    RETRY_QUEUE,
                    lambda queue: _dequeue_batch(queue, is_due, transaction),
                )
        with warehouse.transaction() as transaction:
            outcome_counts.update(_send_batch(transaction, topics, now, policy))


def record_attempts(transaction: Transaction, attempts: DataFrame) -> None:
    """Assign IDs to send attempts and append them.

    Expects one row per message, with ``attempted_at``, ``succeeded`` and ``error_text`` columns.
    """
    if attempt_count := attempts.count():
        last_id = transaction.take_ids(SEND_ATTEMPTS, get_id_range_size(attempt_count))
        attempts_with_ids = with_surrogate_ids(
            attempts, ["message_seq"], "attempt_id", last_id, attempt_count
        )
        transaction.append(
            SEND_ATTEMPTS, attempts_with_ids.withColumn("event_id", lit(None))
        )


def _dequeue_batch(
    queue: DataFrame, is_due: Column, transaction: Transaction
) -> DataFrame:
    transaction.append(RESEND_BATCH, queue.filter(is_due))
    return queue.filter(~is_due)


def _send_batch(
    transaction: Transaction, topics: Topics, now: datetime, policy: RetryPolicy
) -> dict[str, int]:
    batch = transaction.read(RESEND_BATCH)
    records = gateway.to_topic_records(
        gateway.decode_messages(batch, "#"), READINGS_TOPIC
    )
    failed_records = topics.send(
        records,
        transaction.warehouse.send_label(
            RESEND_JOB, transaction.counter(RESEND_JOB, "batches")
        ),
    )
    send_results = with_send_results(batch, failed_records, "message_seq")
    attempts = materialize(
        send_results.withColumn(
            "attempted_at", policy.send_time(col("next_attempt_at"), now)
        )
    )
    record_attempts(transaction, attempts)
    pending, dead_letters = apply_retry_results(attempts, policy)
    transaction.append(RETRY_QUEUE, pending)
    transaction.clear(RESEND_BATCH)
    transaction.count(RESEND_JOB, {"batches": 1})
    return {
        "resent": attempts.filter("succeeded").count(),
        "dead": transaction.append(DEAD_LETTERS, dead_letters).count(),
    }
