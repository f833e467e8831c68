"""Batch jobs that apply upsert and delete requests to the device registry."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sensorloom.operators import registry
from sensorloom.operators.keyed import count_by_label, anti_join_monotonic
from sensorloom.operators.outbox import build_device_events
from sensorloom.operators.skew import broadcast_if_small
from sensorloom.scratch import materialize
from sensorloom.sources.warehouse import Transaction, Warehouse
from sensorloom.tables import (
    ALERTS,
    DAILY_STATS,
    DEVICES,
    HANDLED_REQUESTS,
    OUTBOX_EVENTS,
    OUTSIDE_READINGS,
    REFUSED_REQUESTS,
    SLIDING_TOTALS,
    TRACED_LOGS,
)

log = logging.getLogger(__name__)

DEPENDENT_TABLES = (TRACED_LOGS, DAILY_STATS, ALERTS, OUTSIDE_READINGS, SLIDING_TOTALS)


def apply_requests(warehouse: Warehouse, requests: DataFrame) -> dict[str, int]:
    """Apply unprocessed requests and return upsert counts by outcome.

    Accepted upserts emit an outbox event, and rejected ones are written to ``refused_requests``.
    Deleting a registered device cascades to the dependent tables.
    """
    with warehouse.transaction() as transaction:
        pending = anti_join_monotonic(
            requests, transaction.read(HANDLED_REQUESTS), "request_id"
        )
        upserts = materialize(registry.validate_upserts(pending))
        accepted = upserts.filter(col("reason").isNull())

        devices = transaction.read(DEVICES)
        if any(map(transaction.has, DEPENDENT_TABLES)):
            _delete_dependents(
                transaction,
                broadcast_if_small(registry.find_devices_to_delete(devices, pending)),
            )
        transaction.replace(
            DEVICES,
            registry.merge_registry(
                devices, accepted, registry.get_latest_deletes(pending)
            ),
        )
        transaction.append(OUTBOX_EVENTS, build_device_events(accepted))
        transaction.append(REFUSED_REQUESTS, upserts.filter(col("reason").isNotNull()))
        transaction.append(HANDLED_REQUESTS, pending)
    outcome_counts = count_by_label(upserts, coalesce("reason", lit("accepted")))
    log.info("Upserts by outcome: %s", outcome_counts)
    return outcome_counts


def remove_devices(warehouse: Warehouse, requests: DataFrame) -> dict[str, int]:
    """Cascade-delete every device that has a delete request. Return deleted row counts by table.

    All tables are updated in one atomic commit, so readers never see orphaned rows.
    """
    with warehouse.transaction() as transaction:
        devices_to_delete = broadcast_if_small(
            registry.find_devices_to_delete(transaction.read(DEVICES), requests)
        )
        deleted_counts = {
            DEVICES.name: devices_to_delete.count(),
            **_delete_dependents(transaction, devices_to_delete),
        }
        transaction.rewrite(
            DEVICES,
            lambda devices: devices.join(devices_to_delete, "device_id", "left_anti"),
        )
    log.info("Rows deleted: %s", deleted_counts)
    return deleted_counts


def _delete_dependents(
    transaction: Transaction, devices_to_delete: DataFrame
) -> dict[str, int]:
    return {
        table.name: transaction.remove(table, devices_to_delete)
        for table in DEPENDENT_TABLES
        if transaction.has(table)
    }
