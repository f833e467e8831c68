"""Batch jobs over the data assistant's message history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sensorloom.operators import chat_audit, chat_history
from sensorloom.operators.keyed import anti_join_monotonic
from sensorloom.sources.layout import count_rows_per_partition
from sensorloom.sources.warehouse import Warehouse
from sensorloom.tables import CHAT_MESSAGES, CLEARED_MESSAGES, SECURITY_LOG


def clear_histories(warehouse: Warehouse, actions: DataFrame) -> DataFrame:
    """Delete the messages that users asked to clear, and return total and remaining message counts per session.

    Deleted counts are stored per session so that each session's total message count is preserved.
    """
    requests = chat_history.get_latest_clear_requests(actions)

    def flag_cleared(messages: DataFrame) -> DataFrame:
        return chat_history.with_cleared_flag(messages, requests)

    with warehouse.transaction() as transaction:
        to_delete = flag_cleared(transaction.read(CHAT_MESSAGES)).filter("cleared")
        if partition_counts := count_rows_per_partition(to_delete, CHAT_MESSAGES):
            transaction.append(
                CLEARED_MESSAGES,
                to_delete.groupBy("session_id").agg(count("*").alias("deleted_count")),
            )
            transaction.rewrite(
                CHAT_MESSAGES,
                lambda messages: flag_cleared(messages).filter("NOT cleared"),
                partition_counts,
            )
    return chat_history.summarize_history_sizes(
        warehouse.read(CHAT_MESSAGES), warehouse.read(CLEARED_MESSAGES), requests
    )


def log_violations(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Append new SQL policy violations to the security log, and return the sessions to block."""
    with warehouse.transaction() as transaction:
        unlogged_messages = anti_join_monotonic(
            messages, transaction.read(SECURITY_LOG), "chat_seq"
        )
        transaction.append(
            SECURITY_LOG, chat_audit.find_policy_violations(unlogged_messages)
        )
    return chat_audit.violation_bursts(warehouse.read(SECURITY_LOG))
