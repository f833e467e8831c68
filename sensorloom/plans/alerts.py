"""Apply viewers' acknowledge and resolve actions to alerts."""

import logging

from pyspark.sql import DataFrame

from sensorloom.operators.alerts import get_first_responses, get_alert_updates
from sensorloom.operators.keyed import upsert
from sensorloom.scratch import materialize
from sensorloom.sources.layout import count_rows_per_partition
from sensorloom.sources.warehouse import Warehouse
from sensorloom.tables import ALERTS

log = logging.getLogger(__name__)


def apply_alert_actions(warehouse: Warehouse, actions: DataFrame) -> int:
    """Acknowledge and resolve stored alerts according to ``actions``, and return the number of alerts updated."""
    with warehouse.transaction() as transaction:
        updates = materialize(
            get_alert_updates(transaction.read(ALERTS), get_first_responses(actions))
        )
        if partition_counts := count_rows_per_partition(updates, ALERTS):
            transaction.rewrite(
                ALERTS,
                lambda alerts: upsert(alerts, updates, ["alert_id"]),
                partition_counts,
            )
    log.info("Changed %d alerts.", sum(partition_counts.values()))
    return sum(partition_counts.values())
