"""Streaming consumers of change events.

Events are deduplicated in Spark's state store, which keeps every event id (no watermark), so a micro-batch only looks
up its own ids. The ledger tables are written in the same transaction as an event's changes, but are never read.
"""

import time
from collections import Counter, defaultdict
from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from sensorloom.operators import read_models
from sensorloom.operators.events import (
    ALERT_CREATED,
    DEVICE_CREATED,
    DEVICE_UPDATED,
    LOG_CREATED,
    STATS_UPDATED,
    build_ledger_entries,
    parse_events,
    deduplicate_events,
    with_new_id_markers,
)
from sensorloom.scratch import kept_as_parquet, materialize
from sensorloom.sources.layout import DayRange, PartitionFilter, partition_expr
from sensorloom.sources.warehouse import Transaction, Warehouse
from sensorloom.streaming.runner import MicroBatch, Schedule, start_job
from sensorloom.tables import (
    ALERT_VIEW,
    DAILY_STATS_VIEW,
    DEVICE_SUMMARY,
    EVENT_LEDGER,
    FIRST_SEEN_EVENTS,
    LOG_SUMMARY,
    PROCESSED_EVENTS,
    RECENT_HOURS,
    SET_ASIDE_EVENTS,
    Table,
)

READ_MODELS_JOB = "read_models"

_EVENT_TYPE_BY_DATED_MODEL = {LOG_SUMMARY: LOG_CREATED, DAILY_STATS_VIEW: STATS_UPDATED}


def start_event_dedup(
    events: DataFrame, warehouse: Warehouse, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Deduplicate events into ``first_seen_events``, regardless of how late a duplicate arrives."""

    def process_batch(batch: MicroBatch) -> None:
        start_time = time.monotonic()
        with kept_as_parquet(batch.rows) as marked_events:
            first_seen = batch.transaction.append(
                FIRST_SEEN_EVENTS, deduplicate_events(marked_events)
            )
        batch.transaction.append(
            EVENT_LEDGER,
            build_ledger_entries(first_seen, batch.now, _elapsed_millis(start_time)),
        )

    return start_job(
        "event_dedup", with_new_id_markers(events), warehouse, process_batch, schedule
    )


def start_read_models(
    events: DataFrame,
    warehouse: Warehouse,
    models: Collection[Table] = (LOG_SUMMARY, DAILY_STATS_VIEW, ALERT_VIEW),
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Apply each event exactly once, in ``event_seq`` order, to the device summary and the other ``models``.

    The device summary is always maintained because it supplies the device labels for the other models. Its reading
    columns are only updated when ``models`` includes the log summary. A micro-batch rewrites only the buckets of the
    devices it has events for; the 24-hour statistics of all other devices are refreshed once per clock hour.
    ``warehouse.progress(READ_MODELS_JOB)`` counts the applied events.
    """
    dated_models = {
        model: event_type
        for model, event_type in _EVENT_TYPE_BY_DATED_MODEL.items()
        if model in models
    }
    event_types = [DEVICE_CREATED, DEVICE_UPDATED, *dated_models.values()]

    def process_batch(batch: MicroBatch) -> None:
        start_time = time.monotonic()
        with kept_as_parquet(batch.rows) as marked_events:
            new_events = deduplicate_events(marked_events)
            with kept_as_parquet(
                parse_events(new_events, event_types, keep_others=True).drop("event_id")
            ) as parsed_events:
                update_models(new_events, parsed_events, batch)
            batch.transaction.append(
                PROCESSED_EVENTS,
                build_ledger_entries(
                    new_events, batch.now, _elapsed_millis(start_time)
                ),
            )

    def update_models(
        new_events: DataFrame, parsed_events: DataFrame, batch: MicroBatch
    ) -> None:
        transaction = batch.transaction
        buckets, day_counts_by_type = _get_affected_partitions(
            parsed_events, dated_models
        )
        if LOG_SUMMARY in models and _advance_clock_hour(batch):
            buckets = None
        previous_summary = transaction.read(DEVICE_SUMMARY, buckets)
        changes = materialize(
            read_models.device_changes(parsed_events, previous_summary)
        )
        event_count = sum(
            day_counts.total() for day_counts in day_counts_by_type.values()
        )

        def with_device_labels(df: DataFrame) -> DataFrame:
            return read_models.with_labels_on_arrival(
                df, previous_summary, changes, at_most=event_count + 1
            )

        summary = read_models.apply_device_changes(previous_summary, changes)
        if LOG_SUMMARY in models:
            new_logs = read_models.new_log_rows(
                parsed_events, transaction.read(LOG_SUMMARY)
            )
            appended_logs = transaction.append(
                LOG_SUMMARY,
                with_device_labels(new_logs),
                days=day_counts_by_type[LOG_CREATED.name],
            )
            summary = read_models.apply_log_events(
                summary,
                read_models.counted_log_events(
                    parsed_events, previous_summary, changes
                ),
            )
            summary = _refresh_24h_stats(summary, appended_logs, buckets, batch)
        if DAILY_STATS_VIEW in models and day_counts_by_type[STATS_UPDATED.name]:
            stats_updates = with_device_labels(
                read_models.daily_view_changes(parsed_events, batch.now)
            ).select(*DAILY_STATS_VIEW.columns)
            transaction.rewrite(
                DAILY_STATS_VIEW,
                lambda view: read_models.merge_daily_view(view, stats_updates),
                day_counts_by_type[STATS_UPDATED.name],
            )
        if ALERT_VIEW in models and day_counts_by_type[ALERT_CREATED.name]:
            _store_alerts(new_events, transaction)
        transaction.rewrite(DEVICE_SUMMARY, lambda _: summary, buckets)
        batch.count({"applied": event_count})

    projected_events = events.drop("aggregate_type", "service", "metadata")
    return start_job(
        READ_MODELS_JOB,
        with_new_id_markers(projected_events),
        warehouse,
        process_batch,
        schedule,
    )


def _get_affected_partitions(
    parsed_events: DataFrame, dated_models: dict
) -> tuple[set[str], dict[str | None, Counter]]:
    """Return the affected device buckets and, for each known event type, the event count per date partition."""
    known_types = [
        event_type.name for event_type in (ALERT_CREATED, *dated_models.values())
    ]
    grouped = parsed_events.groupBy(
        when(col("event_type").isin(known_types), col("event_type")),
        when(col("device_id").isNotNull(), partition_expr(DEVICE_SUMMARY)),
        coalesce(
            *(
                when(event_type.matches, partition_expr(model))
                for model, event_type in dated_models.items()
            ),
            lit("")
        ),
    )
    buckets = set()
    day_counts_by_type = defaultdict(Counter)
    for type_name, bucket, day, count in grouped.count().collect():
        buckets.add(bucket)
        day_counts_by_type[type_name][day] += count
    return buckets - {None}, day_counts_by_type


def _advance_clock_hour(batch: MicroBatch) -> bool:
    """Record the current clock hour and return whether all devices need a refresh.

    The hourly totals are cleared if the clock has moved back to an earlier hour.
    """
    transaction = batch.transaction
    elapsed_hours = (batch.now - datetime.min) // timedelta(
        hours=1
    ) - transaction.counter(RECENT_HOURS.name, "hour")
    transaction.count(RECENT_HOURS.name, {"hour": elapsed_hours})
    if elapsed_hours < 0:
        transaction.clear(RECENT_HOURS)
    return elapsed_hours != 0 or not transaction.has(RECENT_HOURS)


def _refresh_24h_stats(
    summary: DataFrame, new_logs: DataFrame, buckets: PartitionFilter, batch: MicroBatch
) -> DataFrame:
    """Refresh the 24-hour statistics from hourly totals, to avoid aggregating a full day of logs per micro-batch.

    If there are no totals (e.g. after a sync), they are backfilled from the log summary.
    """
    transaction, now = batch.transaction, batch.now
    recent_logs = transaction.read(
        LOG_SUMMARY, DayRange((now - read_models.RECENT).date())
    )
    logs_to_aggregate = new_logs if transaction.has(RECENT_HOURS) else recent_logs
    hourly_totals = transaction.rewrite(
        RECENT_HOURS,
        lambda existing: read_models.add_to_recent_hours(
            existing, logs_to_aggregate, now
        ),
        buckets,
    )
    return read_models.with_recent_figures(summary, hourly_totals, recent_logs, now)


def _store_alerts(events: DataFrame, transaction: Transaction) -> None:
    parsed_alerts = read_models.announced_alerts(events)
    transaction.append(
        SET_ASIDE_EVENTS, parsed_alerts.filter(col("reason").isNotNull())
    )
    transaction.append(
        ALERT_VIEW,
        read_models.new_alert_rows(parsed_alerts, transaction.read(ALERT_VIEW)),
    )


def _elapsed_millis(start_time: float) -> int:
    return round(1000 * (time.monotonic() - start_time))
