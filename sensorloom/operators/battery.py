"""Forecast when each device's battery will run low."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    regr_slope,
    struct,
    when,
)

from sensorloom.functions.times import at, to_micros, micros_between
from sensorloom.operators.fleet import LOW_BATTERY_THRESHOLD
from sensorloom.operators.ordered import with_previous_non_null
from sensorloom.operators.quality import is_in_range
from sensorloom.operators.skew import skew_safe_join

LOOKBACK = timedelta(days=7)
RECHARGE_THRESHOLD = 30
MIN_DRAIN_PER_DAY = 0.01
MIN_DISTINCT_TIMESTAMPS = 3

_ORDER_COLUMNS = ["reading_ts", "log_id"]


def get_levels_since_recharge(logs: DataFrame, now: datetime) -> DataFrame:
    """Return each device's in-range battery levels from the past week, starting at its last recharge."""
    is_recent = col("reading_ts").between(at(now - LOOKBACK), at(now))
    levels = logs.filter(is_recent & is_in_range("battery_level")).select(
        "device_id", *_ORDER_COLUMNS, "battery_level"
    )
    lagged_levels = with_previous_non_null(
        levels, ["device_id"], _ORDER_COLUMNS, col("battery_level"), "previous_level"
    )
    recharges = lagged_levels.filter(
        col("battery_level") - col("previous_level") > RECHARGE_THRESHOLD
    )
    last_recharges = recharges.groupBy("device_id").agg(
        F.max(struct(*_ORDER_COLUMNS)).alias("recharged")
    )
    is_current_cycle = col("recharged").isNull() | (
        struct(*_ORDER_COLUMNS) >= col("recharged")
    )
    return (
        skew_safe_join(levels, last_recharges, ["device_id"])
        .filter(is_current_cycle)
        .drop("recharged")
    )


def forecast_battery_drain(logs: DataFrame, now: datetime) -> DataFrame:
    """Fit a least-squares line to each device's levels and estimate the days until ``LOW_BATTERY_THRESHOLD``.

    ``days_to_low`` is 0 if the battery is already low, and null if its drain is negligible.
    """
    day_offset = micros_between(at(now), col("reading_ts")) / to_micros(
        timedelta(days=1)
    )
    level = col("battery_level").cast("double")
    fits = (
        get_levels_since_recharge(logs, now)
        .groupBy("device_id")
        .agg(
            count("*").alias("point_count"),
            count_distinct("reading_ts").alias("time_count"),
            when(F.min(level) < F.max(level), regr_slope(level, day_offset))
            .otherwise(0.0)
            .alias("slope_per_day"),
            avg(level).alias("mean_level"),
            avg(day_offset).alias("mean_day"),
        )
    )
    slope = col("slope_per_day")
    level_now = col("mean_level") - slope * col("mean_day")
    days_to_low = when(level_now <= LOW_BATTERY_THRESHOLD, 0.0).when(
        slope < -MIN_DRAIN_PER_DAY, (LOW_BATTERY_THRESHOLD - level_now) / slope
    )
    return fits.filter(col("time_count") >= MIN_DISTINCT_TIMESTAMPS).select(
        "device_id",
        "point_count",
        "slope_per_day",
        level_now.alias("level_now"),
        days_to_low.alias("days_to_low"),
    )
