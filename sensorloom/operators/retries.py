"""Retry queue for sensor messages whose initial send failed."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, size, when

from sensorloom.functions.times import at
from sensorloom.operators.outbox import (
    collect_attempt_histories,
    count_leading_failures,
)


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: the first retry is immediate, then the delay starts at ``backoff`` and doubles each time.

    With a ``simulated`` clock (e.g. in a replay) there is no waiting: each send is timestamped at its scheduled time.
    """

    max_retries: int = 3
    backoff: timedelta = timedelta(seconds=5)
    simulated: bool = False

    def __post_init__(self) -> None:
        if self.max_retries < 1:
            raise ValueError("A message must get at least one retry.")

    def send_time(self, scheduled_at: Column, now: datetime) -> Column:
        return scheduled_at if self.simulated else at(now)

    def wait_after(self, failed_retries: Column) -> Column:
        return lit(self.backoff) * when(
            failed_retries > 0, F.pow(2, failed_retries - 1)
        ).otherwise(0)


def build_retry_queue_rows(
    messages: DataFrame, failures: DataFrame, policy: RetryPolicy, now: datetime
) -> DataFrame:
    """Build retry queue rows for the ``messages`` that have a failed send in ``failures``."""
    errors = failures.select(
        col("seq").alias("message_seq"), col("error_text").alias("first_error")
    )
    return messages.join(errors, "message_seq").withColumns(
        {
            "attempts": lit(0),
            "last_error": lit(None),
            "next_attempt_at": policy.send_time(col("arrival_ts"), now),
        }
    )


def build_initial_attempts(queued: DataFrame) -> DataFrame:
    """Build the initial failed attempt record for each row from ``build_retry_queue_rows``."""
    attempt = {
        "attempted_at": col("next_attempt_at"),
        "succeeded": lit(False),
        "error_text": col("first_error"),
    }
    return queued.withColumns(attempt)


def apply_retry_results(
    retried: DataFrame, policy: RetryPolicy
) -> tuple[DataFrame, DataFrame]:
    """Apply the latest retry results to queued messages and return ``(pending, dead_letters)``."""
    attempts = col("attempts") + 1
    failed = retried.filter(~col("succeeded")).withColumns(
        {
            "attempts": attempts,
            "last_error": col("error_text"),
            "next_attempt_at": col("attempted_at") + policy.wait_after(attempts),
        }
    )
    retries_exhausted = col("attempts") >= policy.max_retries
    return failed.filter(~retries_exhausted), failed.filter(retries_exhausted)


def compute_retry_states(
    messages: DataFrame, attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Classify messages whose first send failed as ``delivered``, ``pending`` or ``dead`` and count failed retries."""
    histories = collect_attempt_histories(
        attempts, "message_seq", policy.max_retries + 1
    )
    failed = histories.withColumn("failures", count_leading_failures()).filter(
        col("failures") > 0
    )

    failed_retries = col("failures") - 1
    last_failure = get("history", failed_retries)
    state = (
        when(col("failures") < size("history"), "delivered")
        .when(failed_retries >= policy.max_retries, "dead")
        .otherwise("pending")
    )
    delay = policy.wait_after(failed_retries)
    return failed.join(
        messages.select("message_seq", "arrival_ts", "topic", "payload"), "message_seq"
    ).select(
        "message_seq",
        "arrival_ts",
        "topic",
        "payload",
        state.alias("queue_state"),
        failed_retries.alias("attempts"),
        get("history", 0)["error_text"].alias("first_error"),
        when(failed_retries > 0, last_failure["error_text"]).alias("last_error"),
        when(state == "pending", last_failure["attempted_at"] + delay).alias(
            "next_attempt_at"
        ),
    )
