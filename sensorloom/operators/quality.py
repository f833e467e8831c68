"""Data quality checks on stored readings: out-of-range values, duplicates, late arrivals and reporting gaps."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from sensorloom.functions.times import at, epoch_micros, floor_to_multiple, to_micros
from sensorloom.operators.keyed import first_per_key
from sensorloom.tables import MEASURES, READING_VALUES

# The physically plausible range of each measure (inclusive).
VALID_RANGES = {
    "temperature": (-50, 100),
    "humidity": (0, 100),
    "pressure": (900, 1100),
    "battery_level": (0, 100),
}
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

_READING_KEY = ["device_id", "reading_ts"]
_GAP_BUCKET_SIZE = timedelta(minutes=10)
_SCORECARD_COUNT_COLUMNS = (
    "reading_count",
    "out_of_range_count",
    "empty_count",
    "duplicate_count",
    "late_count",
)


def is_in_range(measure: str) -> Column:
    """Check whether ``measure`` is within its valid range. Null if the measure is null."""
    return col(measure).between(*VALID_RANGES[measure])


def has_range_violation() -> Column:
    """Check whether any measure of a reading is outside its valid range. Never null."""
    return coalesce(
        reduce(or_, (~is_in_range(measure) for measure in VALID_RANGES)), lit(False)
    )


def find_range_violations(logs: DataFrame) -> DataFrame:
    """Return one row per reading and out-of-range measure, labeled ``low`` or ``high``."""
    range_checks = (
        struct(
            lit(measure).alias("measure_name"),
            col(measure).cast("decimal(7,2)").alias("measured_value"),
            when(col(measure) < low, "low")
            .when(col(measure) > high, "high")
            .alias("violation"),
        )
        for measure, (low, high) in VALID_RANGES.items()
    )
    unpivoted = logs.filter(has_range_violation()).select(
        "log_id", *_READING_KEY, inline(array(*range_checks))
    )
    return unpivoted.filter(col("violation").isNotNull())


def deduplicate_readings(logs: DataFrame) -> DataFrame:
    """Keep the first stored reading for each device and timestamp."""
    return first_per_key(logs, _READING_KEY, ["log_id"])


def find_duplicate_readings(logs: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the readings dropped by deduplication, with the retained reading's ID and whether their values match."""
    values = struct(*READING_VALUES)
    originals = deduplicated.select(
        *_READING_KEY, col("log_id").alias("kept_log_id"), values.alias("kept_values")
    )
    duplicates = logs.join(originals, _READING_KEY).filter(
        col("log_id") != col("kept_log_id")
    )
    return duplicates.select(
        "log_id",
        *_READING_KEY,
        "kept_log_id",
        (values == col("kept_values")).alias("same_values"),
    )


def build_quality_scorecard(
    devices: DataFrame, logs: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Count each device's out-of-range, empty, duplicate and late readings, and find its longest reporting gap.

    Gaps are measured only between ``since`` and ``until``, so that a wrong device clock does not create
    a false gap. They are computed in two stages, within short time buckets and then across them, so that
    no single task has to sort all readings of a high-volume device.
    """
    timestamp_counts = logs.groupBy(*_READING_KEY).agg(
        count("*").alias("reading_count"),
        count_if(has_range_violation()).alias("out_of_range_count"),
        count_if(coalesce(*MEASURES).isNull()).alias("empty_count"),
        (count("*") - 1).alias("duplicate_count"),
        count_if(
            col("created_at") > col("reading_ts") + lit(LATE_ARRIVAL_THRESHOLD)
        ).alias("late_count"),
    )
    reading_micros = epoch_micros(col("reading_ts"))
    in_period_micros = when(
        col("reading_ts").between(at(since), at(until)), reading_micros
    )
    point_intervals = timestamp_counts.withColumns(
        {
            "bucket": floor_to_multiple(reading_micros, to_micros(_GAP_BUCKET_SIZE)),
            "first": in_period_micros,
            "last": in_period_micros,
            "gap": lit(None).cast("long"),
        }
    )
    scores = _merge_intervals_with_max_gap(
        _merge_intervals_with_max_gap(point_intervals, "device_id", "bucket"),
        "device_id",
    )
    return (
        devices.select("device_id")
        .join(scores, "device_id", "left")
        .select(
            "device_id",
            *(zeroifnull(name).alias(name) for name in _SCORECARD_COUNT_COLUMNS),
            (col("gap") / 1e6).alias("longest_gap_s"),
        )
    )


def _merge_intervals_with_max_gap(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's disjoint intervals, summing counts and keeping the longest gap within or between them."""
    previous_end = lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    with_gaps = intervals.withColumn(
        "gap", greatest("gap", col("first") - previous_end)
    )
    return with_gaps.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _SCORECARD_COUNT_COLUMNS),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("gap").alias("gap"),
    )
