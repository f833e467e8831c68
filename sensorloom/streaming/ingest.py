"""Streaming ingestion of landed messages into stored readings and statistics.

The gateway and the reading store can run as two jobs connected by a topic, or as a single job.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from sensorloom.operators import gateway, readings, retries
from sensorloom.operators.gateway import GatewayRules
from sensorloom.operators.keyed import count_by_label
from sensorloom.operators.live_feed import to_frame_records
from sensorloom.operators.outbox import log_events
from sensorloom.operators.retries import RetryPolicy
from sensorloom.operators.skew import repartition_if_needed
from sensorloom.plans.messages import record_attempts
from sensorloom.scratch import cached
from sensorloom.sources.layout import partition_expr
from sensorloom.sources.topics import READINGS_TOPIC, Topics
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.reading_stats import refresh_daily_stats
from sensorloom.streaming.runner import MicroBatch, Schedule, start_job
from sensorloom.tables import (
    OPEN_WINDOWS,
    OUTBOX_EVENTS,
    QUARANTINE,
    RETRY_QUEUE,
    SENSOR_LOGS,
    TRACED_LOGS,
)

GATEWAY_JOB = "gateway"
READING_STORE_JOB = "reading_store"
END_TO_END_JOB = "end_to_end"

RegistryLoader = Callable[[], DataFrame]


def start_gateway(
    messages: DataFrame,
    topics: Topics,
    warehouse: Warehouse,
    rules: GatewayRules = GatewayRules(),
    schedule: Schedule = Schedule(),
    retry_policy: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Forward messages that pass the topic filter, decoding and rate limits, keyed by device.

    All other messages are quarantined. ``warehouse.progress(GATEWAY_JOB)`` counts the outcomes. Failed sends
    are added to the retry queue for ``plans.messages.resend_due_messages``.
    """

    def process_batch(batch: MicroBatch) -> None:
        with _apply_gateway_rules(batch, rules) as (accepted, accepted_count):
            failed = topics.send(
                gateway.to_topic_records(accepted, READINGS_TOPIC), batch.label
            )
            if failed is not None:
                queued = batch.transaction.append(
                    RETRY_QUEUE,
                    retries.build_retry_queue_rows(
                        accepted, failed, retry_policy, batch.now
                    ),
                )
                record_attempts(
                    batch.transaction, retries.build_initial_attempts(queued)
                )
        batch.count({"forwarded": accepted_count})

    return start_job(GATEWAY_JOB, messages, warehouse, process_batch, schedule)


def start_reading_store(
    messages: DataFrame,
    load_registry: RegistryLoader,
    warehouse: Warehouse,
    feed: Topics,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Store each valid reading together with its outbox event, and publish it to the live ``feed``.

    ``load_registry`` is called for every micro-batch, so newly registered devices are picked up immediately.
    ``warehouse.progress(READING_STORE_JOB)`` counts stored and rejected messages.
    """

    def process_batch(batch: MicroBatch) -> None:
        _store_readings(
            repartition_if_needed(batch.rows, "message_seq"),
            load_registry(),
            feed,
            batch,
        )

    return start_job(READING_STORE_JOB, messages, warehouse, process_batch, schedule)


def start_end_to_end(
    messages: DataFrame,
    load_registry: RegistryLoader,
    warehouse: Warehouse,
    rules: GatewayRules = GatewayRules(),
    schedule: Schedule = Schedule(),
    feed: Topics | None = None,
    job: str = END_TO_END_JOB,
) -> StreamingQuery:
    """Run the gateway, reading store and daily statistics as one job, publishing stored readings to ``feed`` if given.

    ``warehouse.progress(job)`` counts the outcomes, which sum to the number of messages read.
    """

    def process_batch(batch: MicroBatch) -> None:
        with _apply_gateway_rules(batch, rules) as (accepted, _):
            logs, day_counts = _store_readings(accepted, load_registry(), feed, batch)
        refresh_daily_stats(
            logs, day_counts, batch.transaction.read(SENSOR_LOGS, day_counts), batch
        )

    return start_job(job, messages, warehouse, process_batch, schedule)


@contextmanager
def _apply_gateway_rules(
    batch: MicroBatch, rules: GatewayRules
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the accepted messages and their count. Rejected messages are quarantined and counted by reason."""
    transaction = batch.transaction
    with cached(gateway.decode_messages(batch.rows, rules.topic_filter)) as decoded:
        traffic = gateway.measure_traffic(decoded)
        rate_limited, window_state = gateway.find_rate_limited(
            decoded, traffic, rules, transaction.read(OPEN_WINDOWS)
        )
        if traffic.limitable:
            transaction.replace(OPEN_WINDOWS, window_state)
        classified = gateway.with_outcome(decoded, rate_limited)
        quarantine_counts = count_by_label(
            transaction.append(QUARANTINE, gateway.to_quarantine_rows(classified)),
            "reason",
        )
        batch.count(quarantine_counts)
        yield gateway.forwarded(classified), traffic.messages - sum(
            quarantine_counts.values()
        )


def _store_readings(
    messages: DataFrame, devices: DataFrame, feed: Topics | None, batch: MicroBatch
) -> tuple[DataFrame, dict[str, int]]:
    """Store valid readings and quarantine the rest. Return the stored rows and their count per date partition."""
    transaction = batch.transaction
    with cached(readings.check_readings(messages, devices)) as validated:
        day_counts = dict(
            validated.groupBy(when(col("reason").isNull(), partition_expr(SENSOR_LOGS)))
            .count()
            .collect()
        )
        total_count = sum(day_counts.values())
        rejected_count = day_counts.pop(None, 0)
        accepted = readings.to_log_rows(
            validated, _reserve_log_ids(batch, total_count), total_count, batch.now
        )
        logs = transaction.append(TRACED_LOGS, accepted, regroup=False, days=day_counts)
        if rejected_count:
            transaction.append(QUARANTINE, readings.rejected_messages(validated))
    transaction.append(OUTBOX_EVENTS, log_events(logs, batch.now), regroup=False)
    if feed is not None:
        batch.send(feed, to_frame_records(logs))
    batch.count(
        {
            name: count
            for name, count in (
                ("stored", total_count - rejected_count),
                ("rejected", rejected_count),
            )
            if count
        }
    )
    return logs, day_counts


def _reserve_log_ids(batch: MicroBatch, count: int) -> int:
    """Reserve ``count`` log ids in a separate transaction and return the id offset.

    Live feed frames are published before the batch commits, so the reservation is committed first to give a
    retried batch the same ids.
    """
    counter_group = f"log_ids_of_{batch.job}"
    with batch.transaction.warehouse.transaction() as id_transaction:
        if (
            batch_lag := batch.number
            + 1
            - id_transaction.counter(counter_group, "batches")
        ):
            id_offset = id_transaction.take_ids(SENSOR_LOGS, count)
            id_transaction.count(
                counter_group,
                {
                    "batches": batch_lag,
                    "after": id_offset - id_transaction.counter(counter_group, "after"),
                },
            )
        return id_transaction.counter(counter_group, "after")
