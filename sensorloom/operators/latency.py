"""Latency metrics for assistant responses and gateway message processing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    stddev_samp,
    when,
    zeroifnull,
)

from sensorloom.functions.numbers import is_finite
from sensorloom.functions.times import bucket_start
from sensorloom.operators.chat_audit import get_user_questions
from sensorloom.operators.keyed import top_n

# (grade, maximum mean latency in seconds, minimum success rate in percent). Both bounds are exclusive.
GRADE_THRESHOLDS = (("EXCELLENT", 2, 95), ("GOOD", 3, 90), ("FAIR", 5, 80))
LOWEST_GRADE = "POOR"

_PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
_PERCENTILE_ACCURACY = 10_000


def compute_latency_by_prompt(messages: DataFrame) -> DataFrame:
    """Compute each prompt's success rate and the latency of its successful runs, omitting prompts with none."""
    runs = get_user_questions(messages).filter(
        col("succeeded").isNotNull() & is_finite(col("latency_s"))
    )
    success_latency = when(col("succeeded"), col("latency_s"))
    prompt_stats = runs.groupBy(col("chat_text").alias("prompt")).agg(
        count("*").alias("run_count"),
        (100 * count(success_latency) / count("*")).alias("success_rate"),
        avg(success_latency).alias("avg_latency"),
        F.min(success_latency).alias("min_latency"),
        F.max(success_latency).alias("max_latency"),
        zeroifnull(stddev_samp(success_latency)).alias("std_latency"),
    )
    return prompt_stats.filter(col("min_latency").isNotNull())


def compute_latency_rating(prompt_stats: DataFrame) -> DataFrame:
    """Compute an overall grade from ``compute_latency_by_prompt``, weighting prompts equally; empty for empty input."""
    overall = prompt_stats.select(
        count("*").alias("prompt_count"),
        avg("avg_latency").alias("avg_latency"),
        F.min("avg_latency").alias("min_latency"),
        F.max("avg_latency").alias("max_latency"),
        avg("success_rate").alias("avg_success_rate"),
    )
    grade_cases = (
        when(
            (col("avg_latency") < max_latency_s)
            & (col("avg_success_rate") > min_success_rate),
            grade,
        )
        for grade, max_latency_s, min_success_rate in GRADE_THRESHOLDS
    )
    return overall.filter(col("prompt_count") > 0).withColumn(
        "rating", coalesce(*grade_cases, lit(LOWEST_GRADE))
    )


def recent_processing_times(messages: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the gateway processing times of the latest ``limit`` messages that have one.

    These messages fall within the latest ``limit`` distinct arrival seconds, so the top-N can skip older files.
    """
    timed_messages = messages.filter(col("processing_ms").isNotNull()).select(
        "message_seq", "arrival_ts", "processing_ms"
    )
    distinct_seconds = timed_messages.select(
        bucket_start(col("arrival_ts"), "second").alias("second")
    ).distinct()
    cutoff_ts = (
        distinct_seconds.orderBy(desc("second"))
        .limit(limit)
        .select(F.min("second"))
        .scalar()
    )
    candidates = timed_messages.filter(col("arrival_ts") >= cutoff_ts)
    latest = top_n(
        candidates, [desc("arrival_ts"), desc("message_seq")], limit, "recency"
    )
    return latest.select("recency", *timed_messages.columns)


def compute_hourly_percentiles(messages: DataFrame) -> DataFrame:
    """Compute the hourly count, maximum and approximate percentiles (from a mergeable sketch) of processing times."""
    timed_messages = messages.filter(is_finite(col("processing_ms")))
    hourly_stats = timed_messages.groupBy(
        bucket_start(col("arrival_ts"), "hour").alias("hour_start")
    ).agg(
        count("*").alias("message_count"),
        percentile_approx(
            "processing_ms", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("estimates"),
        F.max("processing_ms").alias("max_ms"),
    )
    percentile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    )
    return hourly_stats.select(
        "hour_start", "message_count", *percentile_cols, "max_ms"
    )
