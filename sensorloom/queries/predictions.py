"""Machine learning queries on sensor readings: battery forecasts, climate clustering and warning prediction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.battery import forecast_battery_drain
from sensorloom.operators.climate import compute_climate_features, cluster_climate_zones
from sensorloom.plans.readings import train_warning_model
from sensorloom.queries.export import NOW
from sensorloom.queries.sql_parts import NOW_SQL
from sensorloom.scratch import new_scratch_path
from sensorloom.sources.parquet import read_table
from sensorloom.tables import SENSOR_LOGS

TRAINING_CUTOFF = datetime(2024, 1, 27)


def battery_drain_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's battery drain rate since its last recharge and the days until it reaches 20 percent."""
    return forecast_battery_drain(read_table(spark, folder, SENSOR_LOGS), NOW)


BATTERY_DRAIN_FORECAST_SQL = f"""
    WITH levels AS (
        SELECT device_id, battery_level, (epoch_us(reading_ts) - epoch_us({NOW_SQL})) / 864e8 AS day,
               row_number() OVER history AS step, battery_level - lag(battery_level) OVER history > 30 AS recharged
        FROM sensor_logs
        WHERE battery_level BETWEEN 0 AND 100 AND reading_ts BETWEEN {NOW_SQL} - INTERVAL 7 DAY AND {NOW_SQL}
        WINDOW history AS (PARTITION BY device_id ORDER BY reading_ts, log_id))
    SELECT device_id, count(*) AS point_count, regr_slope(battery_level, day) AS slope_per_day,
           regr_intercept(battery_level, day) AS level_now,
           CASE WHEN level_now <= 20 THEN 0 WHEN slope_per_day < -0.01 THEN (20 - level_now) / slope_per_day
           END AS days_to_low
    FROM (FROM levels QUALIFY step >= coalesce(max(step) FILTER (recharged) OVER (PARTITION BY device_id), 1))
    GROUP BY device_id HAVING count(DISTINCT day) >= 3"""


def device_climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster devices into five climate zones by mean temperature and humidity."""
    return cluster_climate_zones(
        compute_climate_features(read_table(spark, folder, SENSOR_LOGS))
    )


def warning_status_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on readings before the cutoff and predict the warning probability of each later reading."""
    logs = read_table(spark, folder, SENSOR_LOGS)
    return train_warning_model(
        logs, TRAINING_CUTOFF, new_scratch_path(spark, "warning-model")
    ).scores
