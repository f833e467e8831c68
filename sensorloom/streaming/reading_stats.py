"""Streaming jobs that maintain tables derived from stored readings.

No watermark is set because arbitrarily late readings must be accepted. Daily and windowed aggregates
would therefore grow without bound in Spark's state store, so they are kept in date-partitioned tables
instead. A micro-batch touches only the partitions it has readings for.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorloom.operators import alerts, rollup
from sensorloom.operators.keyed import anti_join, upsert
from sensorloom.plans.daily_rollup import upsert_statistics
from sensorloom.scratch import materialize
from sensorloom.sources.layout import count_rows_per_partition
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.runner import MicroBatch, Schedule, start_job
from sensorloom.tables import (
    ALERTS,
    DEVICE_STATE,
    OUTSIDE_READINGS,
    SENSOR_LOGS,
    SLIDING_TOTALS,
)


def start_daily_stats(
    logs: DataFrame, warehouse: Warehouse, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Recompute the daily statistics of every device-day that receives a reading.

    The day's other readings are read from the warehouse, regardless of which job stored them. Streamed readings
    missing from the warehouse are saved to ``outside_readings``. Readings are deduplicated by ``log_id``.
    """

    def process_batch(batch: MicroBatch) -> None:
        transaction = batch.transaction
        incoming = materialize(batch.rows)
        day_counts = count_rows_per_partition(incoming, SENSOR_LOGS)
        stored = OUTSIDE_READINGS.conform(transaction.read(SENSOR_LOGS, day_counts))
        existing = stored.unionByName(transaction.read(OUTSIDE_READINGS, day_counts))
        transaction.append(
            OUTSIDE_READINGS,
            anti_join(incoming, existing, "log_id").distinct(),
            days=day_counts,
        )
        external = anti_join(
            transaction.read(OUTSIDE_READINGS, day_counts), stored, "log_id"
        )
        refresh_daily_stats(incoming, day_counts, stored.unionByName(external), batch)

    return start_job(
        "daily_stats",
        OUTSIDE_READINGS.conform(logs),
        warehouse,
        process_batch,
        schedule,
    )


def start_sliding_stats(
    logs: DataFrame,
    warehouse: Warehouse,
    window_duration: timedelta = timedelta(hours=24),
    step: timedelta = timedelta(hours=6),
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain per-device totals over windows of ``window_duration`` that slide by ``step``."""

    def process_batch(batch: MicroBatch) -> None:
        batch_totals = materialize(
            rollup.sliding_totals(batch.rows, window_duration, step)
        )
        batch.transaction.rewrite(
            SLIDING_TOTALS,
            lambda existing: rollup.merge_totals(
                existing.unionByName(batch_totals), rollup.WINDOW_KEY
            ),
            count_rows_per_partition(batch_totals, SLIDING_TOTALS),
        )

    climate_readings = logs.select("device_id", "reading_ts", *rollup.CLIMATE_MEASURES)
    return start_job(
        "sliding_stats", climate_readings, warehouse, process_batch, schedule
    )


def start_device_state(
    logs: DataFrame, warehouse: Warehouse, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Maintain each device's last stored reading and running count. The state holds one row per device."""

    def process_batch(batch: MicroBatch) -> None:
        updates = materialize(batch.rows)
        buckets = count_rows_per_partition(updates, DEVICE_STATE)
        batch.transaction.rewrite(
            DEVICE_STATE,
            lambda existing: upsert(existing, updates, ["device_id"]),
            buckets,
        )

    return start_job(
        "device_state",
        rollup.compute_device_state(logs),
        warehouse,
        process_batch,
        schedule,
        output_mode="update",
    )


def start_threshold_alerts(
    logs: DataFrame,
    rules: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append one alert per reading and triggered rule. ``rules`` has the columns of ``ALERT_RULES``."""
    validated_rules = alerts.validate_rules(rules)

    def process_batch(batch: MicroBatch) -> None:
        violations = materialize(alerts.evaluate_rules(batch.rows, validated_rules))
        if day_counts := count_rows_per_partition(violations, ALERTS):
            alert_count = sum(day_counts.values())
            new_alerts = alerts.open_alerts(
                violations,
                batch.transaction.take_ids(ALERTS, alert_count),
                alert_count,
                batch.now,
            )
            batch.transaction.append(ALERTS, new_alerts, regroup=False, days=day_counts)

    measurements = logs.select(
        "log_id", "device_id", "reading_ts", *alerts.RULE_MEASURES
    )
    return start_job(
        "threshold_alerts", measurements, warehouse, process_batch, schedule
    )


def refresh_daily_stats(
    incoming: DataFrame,
    day_counts: Mapping[str, int],
    readings: DataFrame,
    batch: MicroBatch,
) -> None:
    """Recompute and upsert the statistics of the device-days in ``incoming``.

    ``readings`` must contain all readings of the date partitions in ``day_counts``.
    """
    daily_stats = rollup.compute_daily_statistics(
        rollup.filter_affected_device_days(readings, incoming, sum(day_counts.values()))
    )
    upsert_statistics(batch.transaction, daily_stats, day_counts, batch.now)
