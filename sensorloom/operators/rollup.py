"""Daily and sliding-window reading statistics per device.

Readings are first reduced to partial aggregates (*totals*): sums, counts, minimums and maximums. Totals
merge exactly, so a stream can incorporate late readings without rescanning earlier data.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from sensorloom.functions.means import exact_sum, safe_divide, rounded_ratio
from sensorloom.functions.times import at, bucket_start
from sensorloom.operators.keyed import upsert, with_surrogate_ids
from sensorloom.operators.skew import broadcast_if_bounded
from sensorloom.tables import MEASURE_TYPES, MEASURES, STATISTICS

DAY_KEY = ("device_id", "stat_date")
WINDOW_KEY = ("device_id", "window_end")
CLIMATE_MEASURES = ("temperature", "humidity")
DAILY_METRIC_COLUMNS = (*STATISTICS, "record_count")


def aggregate_totals(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the row count and each measure's sum, count, minimum and maximum per key."""
    aggregates = [count("*").alias("record_count")]
    for measure in measures:
        aggregates += [
            exact_sum(col(measure)).alias(f"sum_{measure}"),
            count(measure).alias(f"count_{measure}"),
            F.min(measure).alias(f"min_{measure}"),
            F.max(measure).alias(f"max_{measure}"),
        ]
    return readings.groupBy(*keys).agg(*aggregates)


def merge_totals(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals into one row per key."""
    agg_by_prefix = {"min": F.min, "max": F.max}
    aggregates = (
        agg_by_prefix.get(name.partition("_")[0], F.sum)(name)
        .cast(sql_type)
        .alias(name)
        for name, sql_type in partial_totals.dtypes
        if name not in keys
    )
    return partial_totals.groupBy(*keys).agg(*aggregates)


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute totals per device and event date (from the device-reported ``reading_ts``)."""
    return aggregate_totals(
        readings.withColumn("stat_date", col("reading_ts").cast("date")),
        DAY_KEY,
        MEASURES,
    )


def totals_to_statistics(daily_totals: DataFrame) -> DataFrame:
    """Derive daily statistics from totals. Means are rounded once, half away from zero."""
    stat_columns = []
    for measure, sql_type in MEASURE_TYPES.items():
        mean = rounded_ratio(col(f"sum_{measure}"), col(f"count_{measure}"), sql_type)
        stat_columns += [
            mean.alias(f"avg_{measure}"),
            f"min_{measure}",
            f"max_{measure}",
        ]
    return daily_totals.select(*DAY_KEY, *stat_columns, "record_count")


def compute_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute the reading count and each measure's mean, minimum and maximum per device and date."""
    return totals_to_statistics(compute_daily_totals(readings))


def filter_affected_device_days(
    readings: DataFrame, new_readings: DataFrame, new_count: int
) -> DataFrame:
    """Filter ``readings`` to the device-date pairs found in ``new_readings``, which has ``new_count`` rows."""
    date_column = {"stat_date": col("reading_ts").cast("date")}
    affected_keys = broadcast_if_bounded(
        new_readings.withColumns(date_column).select(*DAY_KEY).distinct(), new_count
    )
    return readings.withColumns(date_column).join(
        affected_keys, list(DAY_KEY), "left_semi"
    )


def merge_statistics(
    existing: DataFrame, updates: DataFrame, last_id: int, max_rows: int, now: datetime
) -> DataFrame:
    """Upsert ``updates``, which has at most ``max_rows`` rows, into the existing statistics.

    Existing rows keep their ``stat_id`` and ``created_at``; new rows get ids after ``last_id``.
    """
    timestamped = updates.withColumns({"created_at": at(now), "updated_at": at(now)})
    changes = with_surrogate_ids(timestamped, DAY_KEY, "stat_id", last_id, max_rows)
    return upsert(existing, changes, DAY_KEY, keep=("stat_id", "created_at"))


def find_missing_dates(readings: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the dates that have readings but no statistics for any device, with their reading counts."""
    by_date = readings.groupBy(col("reading_ts").cast("date").alias("stat_date"))
    daily_counts = by_date.agg(count("*").alias("reading_count"))
    return daily_counts.join(
        stats.select("stat_date").distinct(), "stat_date", "left_anti"
    )


def filter_by_dates(readings: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter readings to the ``stat_date`` values in ``dates``, which are distinct and so few enough to broadcast."""
    target_dates = broadcast(dates.select("stat_date"))
    return readings.join(
        target_dates, col("reading_ts").cast("date") == col("stat_date"), "left_semi"
    )


def audit_statistics_drift(readings: DataFrame, stats: DataFrame) -> DataFrame:
    """Classify each device-day as ``current``, ``stale``, ``missing`` (not stored) or ``orphan`` (no readings)."""
    actual = compute_daily_statistics(readings).select(
        *DAY_KEY, struct(*DAILY_METRIC_COLUMNS).alias("actual")
    )
    stored = stats.select(*DAY_KEY, struct(*DAILY_METRIC_COLUMNS).alias("stored"))
    finding = (
        when(col("stored").isNull(), "missing")
        .when(col("actual").isNull(), "orphan")
        .when(col("stored") == col("actual"), "current")
        .otherwise("stale")
    )
    return actual.join(stored, list(DAY_KEY), "full").select(
        *DAY_KEY,
        finding.alias("finding"),
        col("stored.record_count").alias("stored_count"),
        zeroifnull("actual.record_count").alias("actual_count"),
        col("stored.avg_temperature").alias("stored_avg_temperature"),
        col("actual.avg_temperature").alias("actual_avg_temperature"),
    )


def sliding_totals(
    readings: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Compute climate totals per device and sliding window. Window ends are exclusive and aligned to ``step``.

    Readings are pre-aggregated into panes of one ``step``, so only pane totals are exploded into overlapping windows.
    """
    if length % step:
        raise ValueError("The window length must be a multiple of the step.")
    bucketed = readings.withColumn("pane", bucket_start(col("reading_ts"), step))
    ends = array(
        *(col("pane") + lit(step * offset) for offset in range(1, length // step + 1))
    )
    windows = aggregate_totals(
        bucketed, ["device_id", "pane"], CLIMATE_MEASURES
    ).withColumn("window_end", explode(ends))
    return merge_totals(windows.drop("pane"), WINDOW_KEY)


def compute_sliding_statistics(window_totals: DataFrame) -> DataFrame:
    """Compute each window's reading count, unrounded means, and minimum and maximum temperature."""
    return window_totals.select(
        *WINDOW_KEY,
        col("record_count").alias("reading_count"),
        *(
            safe_divide(col(f"sum_{name}"), col(f"count_{name}")).alias(f"avg_{name}")
            for name in CLIMATE_MEASURES
        ),
        "min_temperature",
        "max_temperature",
    )


def compute_device_state(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading (by ``log_id``, not event time) and total reading count."""
    latest = struct(
        col("log_id").alias("last_log_id"),
        col("reading_ts").alias("last_reading_time"),
        *(col(measure).alias(f"last_{measure}") for measure in MEASURES),
    )
    state = readings.groupBy("device_id").agg(
        max_by(latest, "log_id").alias("latest"), count("*").alias("total_logs_count")
    )
    return state.select("device_id", "latest.*", "total_logs_count")
