"""Analytical queries on the stored readings.

Lookback windows from ``now`` have no upper bound, so readings from devices whose clocks run ahead are included.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    date_add,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from sensorloom.functions.means import exact_sum, mean, safe_divide
from sensorloom.functions.times import at, bucket_start, in_date_range
from sensorloom.operators.keyed import first_per_key, top_n
from sensorloom.operators.ordered import with_row_number
from sensorloom.tables import DEVICE_LABELS, READING_VALUES, STATISTICS

LOW_BATTERY_THRESHOLD = 20

_PAGE_RANGE_BITS = 16


def filter_last_hours(logs: DataFrame, now: datetime, hours: float) -> DataFrame:
    """Return the readings less than ``hours`` hours old."""
    return logs.filter(col("reading_ts") > at(now - timedelta(hours=hours)))


def filter_by_date(logs: DataFrame, day: date) -> DataFrame:
    """Return the readings taken on ``day``."""
    return logs.filter(in_date_range(col("reading_ts"), day))


def filter_by_device(logs: DataFrame, device_id: str) -> DataFrame:
    """Return all readings for one device."""
    return logs.filter(col("device_id") == device_id)


def filter_temperature_readings(logs: DataFrame) -> DataFrame:
    """Return the readings with a non-null temperature."""
    return logs.filter(col("temperature").isNotNull()).select(
        "log_id", "device_id", "reading_ts", "temperature"
    )


def compute_average_temperatures(logs: DataFrame) -> DataFrame:
    """Compute the mean temperature per device."""
    return logs.groupBy("device_id").agg(mean(col("temperature")).alias("avg_temp"))


def compute_temperature_stats(logs: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean temperature per device."""
    return logs.groupBy("device_id").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        mean(col("temperature")).alias("avg_temperature"),
    )


def get_top_devices_by_temperature(logs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the devices with the highest mean temperature. Means are compared as decimals, so ties are exact."""
    device_totals = (
        filter_temperature_readings(logs)
        .groupBy("device_id")
        .agg(
            exact_sum(col("temperature")).alias("total"),
            F.count("*").alias("temperature_count"),
        )
    )
    total = col("total")
    count = col("temperature_count")
    ranked = top_n(
        device_totals.withColumn("exact", total / count),
        [desc("exact"), "device_id"],
        limit,
        "rank_no",
    )
    return ranked.select(
        "rank_no",
        "device_id",
        safe_divide(total, count).alias("avg_temperature"),
        "temperature_count",
    )


def build_temperature_series(logs: DataFrame) -> DataFrame:
    """Build a temperature time series per device, with points numbered chronologically."""
    points = logs.select("device_id", "log_id", "reading_ts", "temperature")
    numbered = with_row_number(
        points, ["device_id"], ["reading_ts", "log_id"], "point_no"
    )
    return numbered.select(
        "device_id", "point_no", "log_id", "reading_ts", "temperature"
    )


def low_battery_devices(
    logs: DataFrame, threshold: float = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Return the devices that ever reported a battery level below ``threshold``."""
    low_battery_logs = logs.filter(
        col("battery_level") < lit(threshold).cast("decimal(12,6)")
    )
    return low_battery_logs.groupBy("device_id").agg(
        F.count("*").alias("low_readings"),
        F.min("battery_level").alias("min_battery_level"),
        F.max("reading_ts").alias("last_low_at"),
    )


def get_latest_readings(devices: DataFrame, logs: DataFrame) -> DataFrame:
    """Join each reporting device to its latest reading, even if that reading contains nulls."""
    latest = first_per_key(logs, ["device_id"], [desc("reading_ts"), desc("log_id")])
    latest_values = latest.select("device_id", "log_id", "reading_ts", *READING_VALUES)
    return devices.select("device_id", *DEVICE_LABELS).join(latest_values, "device_id")


def count_readings_per_device(logs: DataFrame) -> DataFrame:
    """Count the readings per device."""
    return logs.groupBy("device_id").agg(F.count("*").alias("reading_count"))


def count_readings_per_day(logs: DataFrame) -> DataFrame:
    """Count the readings per date, ranked latest first. The unpartitioned window sees only one row per date."""
    grouped_by_date = logs.groupBy(col("reading_ts").cast("date").alias("reading_date"))
    daily_counts = grouped_by_date.agg(F.count("*").alias("reading_count"))
    return daily_counts.withColumn(
        "recency", F.row_number().over(Window.orderBy(desc("reading_date")))
    )


def summarize_fleet(devices: DataFrame, logs: DataFrame) -> DataFrame:
    """Return a single row with the device count, reading counts and overall mean temperature."""
    reading_stats = logs.select(
        F.count("*").alias("reading_count"),
        F.count("temperature").alias("temperature_count"),
        mean(col("temperature")).alias("avg_temperature"),
    )
    return reading_stats.select(
        devices.select(F.count("*")).scalar().alias("device_count"), "*"
    )


def compute_trend(
    logs: DataFrame, measure: str = "temperature", unit: str = "hour"
) -> DataFrame:
    """Compute the fleet-wide mean, minimum and maximum of ``measure`` per time bucket."""
    digits = 12 if dict(logs.dtypes)[measure] == "int" else 8
    return logs.groupBy(
        bucket_start(col("reading_ts"), unit).alias("bucket_start")
    ).agg(
        F.count("*").alias("reading_count"),
        mean(col(measure), digits).alias(f"avg_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
        F.max(measure).alias(f"max_{measure}"),
    )


def climate_pairs(logs: DataFrame) -> DataFrame:
    """Return the readings where both temperature and humidity are non-null."""
    return logs.select("log_id", "temperature", "humidity").filter(
        "temperature IS NOT NULL AND humidity IS NOT NULL"
    )


def compute_climate_correlation(pairs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of temperature and humidity; null if either is constant."""
    temperature = col("temperature")
    humidity = col("humidity")
    has_variance = (F.min(temperature) < F.max(temperature)) & (
        F.min(humidity) < F.max(humidity)
    )
    pearson = try_divide(
        covar_pop(temperature, humidity), stddev_pop(temperature) * stddev_pop(humidity)
    )
    return pairs.select(
        F.count("*").alias("pair_count"),
        mean(temperature).alias("avg_temperature"),
        mean(humidity).alias("avg_humidity"),
        when(has_variance, greatest(lit(-1.0), least(lit(1.0), pearson))).alias(
            "correlation"
        ),
    )


def estimate_reporting_devices(logs: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the distinct devices reporting on each date and in the rolling window of ``days`` ending on it.

    One theta sketch is built per date. It keeps the 2**14 smallest hashes, which gives a relative error of
    about 0.8 percent and an estimate that is unaffected by row order or duplicates.
    """
    daily_sketches = logs.groupBy(col("reading_ts").cast("date").alias("day")).agg(
        F.count("*").alias("readings"),
        theta_sketch_agg(xxhash64("device_id"), 14).alias("devices"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(days - 1)))
    )
    is_same_day = col("age") == 0
    estimates = exploded.groupBy(date_add("day", "age").alias("reading_date")).agg(
        F.max(when(is_same_day, col("readings"))).alias("reading_count"),
        F.max(when(is_same_day, theta_sketch_estimate("devices"))).alias("devices_1d"),
        theta_sketch_estimate(theta_union_agg("devices", 14)).alias(f"devices_{days}d"),
    )
    return estimates.filter(col("reading_count").isNotNull())


def paginate(df: DataFrame, key: str, offset: int, size: int) -> DataFrame:
    """Return ``size`` rows after the first ``offset``, ordered by a unique integer ``key`` and numbered in ``row_no``.

    With a plain limit, every task would send ``offset + size`` full rows to a single task. Instead, only the
    keys are counted per range to find the few ranges that overlap the page, and only those are read.
    """
    key_ranges = df.groupBy(shiftright(key, _PAGE_RANGE_BITS).alias("range")).agg(
        F.count("*").alias("size"),
        F.min(key).alias("least"),
        F.max(key).alias("greatest"),
    )
    leading_ranges = key_ranges.orderBy("range").limit(min(offset + size, 2**31 - 1))
    cumulative_counts = leading_ranges.withColumn(
        "through", F.sum("size").over(Window.orderBy("range"))
    )
    range_offset = col("through") - col("size")
    page_ranges = cumulative_counts.filter(
        (col("through") > offset) & (range_offset < offset + size)
    )
    min_key, max_key, skipped_count = page_ranges.select(
        F.min("least"), F.max("greatest"), F.min(range_offset)
    ).first()

    row_number = F.row_number().over(Window.orderBy(key)) + lit(skipped_count).cast(
        "long"
    )
    candidates = df.filter(col(key).between(min_key, max_key)).select(
        row_number.alias("row_no"), "*"
    )
    return candidates.filter(col("row_no").between(offset + 1, offset + size))


def filter_recent_statistics(stats: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Return the stored daily statistics dated on or after ``today`` minus ``days``."""
    recent = stats.filter(col("stat_date") >= today - timedelta(days=days))
    return recent.select(
        "device_id", "stat_date", "stat_id", *STATISTICS, "record_count"
    )


def get_latest_statistics(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of the daily statistics."""
    latest = top_n(stats, [desc("stat_date"), desc("stat_id")], limit, "recency")
    return latest.select(
        "recency", "stat_id", "device_id", "stat_date", *STATISTICS, "record_count"
    )
