"""Streaming sessionization of the data assistant's chat messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sensorloom.operators.chat_history import (
    SESSION_IDLE_TIMEOUT,
    build_activity_intervals,
    sessionize_intervals,
)
from sensorloom.scratch import materialize
from sensorloom.sources.layout import count_rows_per_partition
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.runner import MicroBatch, Schedule, start_job
from sensorloom.tables import CHAT_SESSIONS


def start_chat_sessions(
    messages: DataFrame,
    warehouse: Warehouse,
    idle_timeout: timedelta = SESSION_IDLE_TIMEOUT,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Start a query that maintains one row per session window in ``chat_sessions``.

    Spark's ``session_window`` requires a watermark and would drop late messages. Instead, new messages are merged
    with any stored windows they could extend, however old, and only those windows' day partitions are rewritten.
    """

    def process_batch(batch: MicroBatch) -> None:
        intervals_df = materialize(build_activity_intervals(batch.rows, idle_timeout))
        cutoff = intervals_df.select(F.min("started_at") - lit(idle_timeout)).scalar()
        recent_df = batch.transaction.read(CHAT_SESSIONS).filter(
            col("last_activity") >= cutoff
        )
        affected_days = count_rows_per_partition(
            recent_df.join(intervals_df, "session_id", "left_semi"), CHAT_SESSIONS
        )
        batch.transaction.rewrite(
            CHAT_SESSIONS,
            lambda df: sessionize_intervals(df.unionByName(intervals_df), idle_timeout),
            affected_days,
        )

    activity_df = messages.select("session_id", "sent_at", "chat_seq", "user_id")
    return start_job("chat_sessions", activity_df, warehouse, process_batch, schedule)
