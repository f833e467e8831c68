"""End-to-end pipelines from raw messages to the monitoring and dashboard tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, zeroifnull

from sensorloom.functions.times import at
from sensorloom.operators.rollup import compute_sliding_statistics
from sensorloom.queries.alerts import STANDARD_ALERT_RULES
from sensorloom.queries.export import (
    NOW,
    RUN_ONCE_SCHEDULE,
    create_topics,
    create_warehouse,
    stream_table,
)
from sensorloom.queries.ingest import END_TO_END_CTES
from sensorloom.queries.sql_parts import NOW_SQL, expand_template, mean_sql
from sensorloom.streaming.chains import monitor_fleet, serve_read_side
from sensorloom.tables import (
    ALERTS,
    DAILY_STATS,
    DEVICE_STATE,
    DEVICE_SUMMARY,
    DEVICES,
    LOG_SUMMARY,
    MEASURE_TYPES,
    SENSOR_LOGS,
    SENSOR_MESSAGES,
    SLIDING_TOTALS,
)

log = logging.getLogger(__name__)


def live_monitoring_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live monitoring pipeline and return each device's state, alert counts and 24-hour statistics."""
    warehouse = create_warehouse(spark, folder, DEVICES)
    messages = stream_table(spark, folder, SENSOR_MESSAGES)
    rules = spark.sql(STANDARD_ALERT_RULES)
    monitor_fleet(
        messages,
        lambda: warehouse.read(DEVICES),
        rules,
        warehouse,
        create_topics(spark),
        RUN_ONCE_SCHEDULE.clock,
    )

    severity_aggs = [
        count_if(col("severity") == severity).alias(f"{severity}_alerts")
        for severity in ("warning", "critical")
    ]
    alert_counts = warehouse.read(ALERTS).groupBy("device_id").agg(*severity_aggs)
    window_stats = compute_sliding_statistics(
        warehouse.read(SLIDING_TOTALS, {NOW.date().isoformat()})
    )
    device_state = warehouse.read(DEVICE_STATE).join(alert_counts, "device_id", "left")
    return device_state.join(
        window_stats.filter(col("window_end") == at(NOW)), "device_id", "left"
    ).select(
        "device_id",
        "total_logs_count",
        "last_reading_time",
        "last_temperature",
        "last_battery_level",
        *(
            zeroifnull(name).alias(name)
            for name in ("warning_alerts", "critical_alerts")
        ),
        zeroifnull("reading_count").alias("readings_24h"),
        col("avg_temperature").alias("avg_temperature_24h"),
    )


_LAST_24H_PREDICATE = (
    f"reading_ts >= {NOW_SQL} - INTERVAL 24 HOUR AND reading_ts < {NOW_SQL}"
)

LIVE_MONITORING_CHAIN_SQL = f"""
    WITH RECURSIVE {END_TO_END_CTES}
    SELECT device_id, count(*) AS total_logs_count,
           last(reading_ts ORDER BY arrival_ts, message_seq) AS last_reading_time,
           {expand_template("last(@ ORDER BY arrival_ts, message_seq) AS last_@", ("temperature", "battery_level"))},
           count(*) FILTER (temperature > 35) + count(*) FILTER (battery_level < 20) AS warning_alerts,
           count(*) FILTER (temperature > 50) AS critical_alerts, count(*) FILTER ({_LAST_24H_PREDICATE}) AS readings_24h,
           {mean_sql(f"if({_LAST_24H_PREDICATE}, temperature, NULL)")} AS avg_temperature_24h
    FROM stored JOIN sensor_messages USING (message_seq) GROUP BY ALL"""


def read_side_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the read models from history, apply the events for all new messages and return a per-device summary."""
    write_store = create_warehouse(spark, folder, DEVICES, SENSOR_LOGS, DAILY_STATS)
    read_store = create_warehouse(spark)
    messages = stream_table(spark, folder, SENSOR_MESSAGES)
    log.info(
        "The read side is in service: %s",
        serve_read_side(
            messages,
            write_store,
            create_topics(spark),
            read_store,
            RUN_ONCE_SCHEDULE.clock,
        ),
    )
    row_counts = read_store.read(LOG_SUMMARY).groupBy("device_id").count()
    return (
        read_store.read(DEVICE_SUMMARY)
        .join(row_counts, "device_id", "left")
        .select(
            "device_id",
            "total_logs_count",
            zeroifnull("count").alias("summary_rows"),
            "last_reading_time",
            *(
                col(f"last_{name}").cast(MEASURE_TYPES[name])
                for name in ("temperature", "humidity")
            ),
            "avg_temperature_24h",
        )
    )


READ_SIDE_END_TO_END_SQL = f"""
    WITH RECURSIVE {END_TO_END_CTES},
    readings AS (
        SELECT device_id, reading_ts, temperature, humidity, 0 AS era, reading_ts AS moment, log_id AS tie
        FROM sensor_logs
        UNION ALL SELECT device_id, reading_ts, temperature, humidity, 1, arrival_ts, message_seq
        FROM stored JOIN sensor_messages USING (message_seq))
    SELECT device_id, count(era) AS total_logs_count, count(era) AS summary_rows,
           last(reading_ts ORDER BY era, moment, tie) AS last_reading_time,
           {expand_template("last(@ ORDER BY era, moment, tie) AS last_@", ("temperature", "humidity"))},
           {mean_sql(f"if(reading_ts >= {NOW_SQL} - INTERVAL 24 HOUR, temperature, NULL)")} AS avg_temperature_24h
    FROM devices LEFT JOIN readings USING (device_id) GROUP BY ALL"""
