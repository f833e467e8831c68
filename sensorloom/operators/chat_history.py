"""Sessionization and message history for the data assistant."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    size,
    struct,
    upper,
)

from sensorloom.functions.times import at, bucket_start
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.ordered import with_row_number, with_preceding_values
from sensorloom.operators.skew import skew_safe_join

SESSION_IDLE_TIMEOUT = timedelta(hours=1)
DEFAULT_USER = "default"
MESSAGE_ORDER = ["sent_at", "chat_seq"]


def get_last_messages(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the last ``limit`` messages of each session, numbered oldest first. A limit of 0 returns all."""
    if limit:
        latest_messages = top_n_per_key(
            messages,
            ["session_id"],
            [desc(name) for name in MESSAGE_ORDER],
            limit,
            "_age",
        )
        window = Window.partitionBy("session_id").orderBy(*MESSAGE_ORDER)
        numbered = latest_messages.withColumn("history_no", row_number().over(window))
    else:
        numbered = with_row_number(
            messages, ["session_id"], MESSAGE_ORDER, "history_no"
        )
    return numbered.select(
        "session_id",
        "history_no",
        "chat_seq",
        "sent_at",
        "speaker",
        "chat_text",
        "sql_text",
    )


def conversation_context(messages: DataFrame, limit: int = 6) -> DataFrame:
    """For each question, return up to ``limit`` preceding messages from its session, one per line."""
    line = concat(upper("speaker"), lit(": "), coalesce("chat_text", lit("")))
    lines = messages.select("session_id", *MESSAGE_ORDER, "speaker", line.alias("line"))
    with_context = with_preceding_values(
        lines, ["session_id"], MESSAGE_ORDER, col("line"), limit, "context"
    )
    return with_context.filter(col("speaker") == "user").select(
        "chat_seq",
        "session_id",
        size("context").alias("context_messages"),
        array_join("context", "\n").alias("context_text"),
    )


def build_activity_intervals(
    messages: DataFrame, idle_timeout: timedelta = SESSION_IDLE_TIMEOUT
) -> DataFrame:
    """Pre-aggregate each session's messages into one activity interval per time bucket of length ``idle_timeout``.

    No gap within a bucket can be long enough to end a session. Even a high-volume session therefore yields one row per
    bucket, and only those rows need to be sorted.
    """
    message_intervals = messages.select(
        "session_id",
        col("sent_at").alias("started_at"),
        col("chat_seq").alias("first_seq"),
        col("sent_at").alias("last_activity"),
        coalesce("user_id", lit(DEFAULT_USER)).alias("user_id"),
        lit(1).alias("message_count"),
    )
    return _merge_intervals(
        message_intervals, bucket_start(col("started_at"), idle_timeout)
    )


def sessionize_intervals(
    intervals: DataFrame, idle_timeout: timedelta = SESSION_IDLE_TIMEOUT
) -> DataFrame:
    """Merge a session's activity intervals that are at most ``idle_timeout`` apart into session windows.

    The output has the same schema as the input, so stored session windows can be merged with new intervals. A
    late-arriving message that bridges a gap merges two session windows into one.
    """
    window = Window.partitionBy("session_id").orderBy("started_at", "first_seq")
    previous_end = F.max("last_activity").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_revived", col("started_at") > previous_end + lit(idle_timeout)
    )
    numbered = flagged.withColumn("_life", count_if("_revived").over(window))
    return _merge_intervals(numbered, col("_life"))


def with_expired_flag(
    session_windows: DataFrame,
    now: datetime,
    idle_timeout: timedelta = SESSION_IDLE_TIMEOUT,
) -> DataFrame:
    """Add ``expired``: whether the session window has been idle for more than ``idle_timeout`` as of ``now``."""
    is_expired = col("last_activity") < at(now - idle_timeout)
    return session_windows.select(
        "session_id",
        "started_at",
        "last_activity",
        "user_id",
        "message_count",
        is_expired.alias("expired"),
    )


def get_latest_clear_requests(actions: DataFrame) -> DataFrame:
    """Return the time of each session's latest clear-history request as ``cleared_at``."""
    clear_requests = actions.filter(
        (col("action_type") == "clear_history") & col("session_id").isNotNull()
    )
    return clear_requests.groupBy("session_id").agg(
        F.max("acted_at").alias("cleared_at")
    )


def with_cleared_flag(messages: DataFrame, clear_requests: DataFrame) -> DataFrame:
    """Add ``cleared``: whether the message was sent at or before its session's ``cleared_at``."""
    is_cleared = coalesce(col("sent_at") <= col("cleared_at"), lit(False))
    return skew_safe_join(messages, clear_requests, ["session_id"]).select(
        *messages.columns, is_cleared.alias("cleared")
    )


def summarize_history_sizes(
    retained_messages: DataFrame, deleted_counts: DataFrame, clear_requests: DataFrame
) -> DataFrame:
    """Return each session's total message count, including deleted messages, and its retained count."""
    retained_stats = retained_messages.groupBy("session_id").agg(
        count("*").alias("kept_count"),
        min_by("chat_seq", struct(*MESSAGE_ORDER)).alias("first_kept_seq"),
    )
    deleted_totals = deleted_counts.groupBy("session_id").agg(
        F.sum("deleted_count").alias("deleted_count")
    )
    sizes = retained_stats.join(deleted_totals, "session_id", "full").fillna(
        0, ["kept_count", "deleted_count"]
    )
    return sizes.join(clear_requests, "session_id", "left").select(
        "session_id",
        "cleared_at",
        (col("kept_count") + col("deleted_count")).alias("message_count"),
        "kept_count",
        "first_kept_seq",
    )


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    merged = intervals.groupBy("session_id", group_key).agg(
        F.min(struct("started_at", "first_seq", "user_id")).alias("first"),
        F.max("last_activity").alias("last_activity"),
        F.sum("message_count").alias("message_count"),
    )
    return merged.select("session_id", "first.*", "last_activity", "message_count")
