"""Check that streaming output is independent of micro-batch boundaries and restarts.

Each stream reads its input from three files and is interrupted twice: just after a warehouse commit, before
Spark has checkpointed the batch, and just before a commit, after all data has been written.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from sensorloom import tables
from sensorloom.operators import chat_history, gateway, rollup
from sensorloom.operators.live_feed import get_buffered_events, deliveries_from_records
from sensorloom.queries import (
    alerts,
    assistant,
    ingest,
    live_feed,
    read_models,
    rollups,
)
from sensorloom.queries.export import NOW, RUN_ONCE_SCHEDULE, stream_table
from sensorloom.sources.parquet import ParquetSource, read_table
from sensorloom.streaming import reading_stats
from sensorloom.streaming.chat_sessions import start_chat_sessions
from sensorloom.streaming.ingest import (
    END_TO_END_JOB,
    start_end_to_end,
    start_gateway,
    start_reading_store,
)
from sensorloom.streaming.live_feed import FANOUT_JOB, start_event_buffer, start_fanout
from sensorloom.streaming.read_models import start_event_dedup, start_read_models
from sensorloom.streaming.runner import BATCH_COUNTER
from tests.support import (
    assert_same_rows,
    run_duckdb,
    write_landing_file,
    stop_at_commit,
)


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def run_with_stops(spark, folder, tmp_path):
    def run(table, sort_columns, start_query, get_split_points=None, overlap=0):
        rows = pq.read_table(folder / f"{table.name}.parquet").sort_by(
            [(name, "ascending") for name in sort_columns]
        )
        first_split, second_split = (
            get_split_points(rows)
            if get_split_points
            else (len(rows) // 3, 2 * len(rows) // 3)
        )
        batches = (
            rows[:first_split],
            rows[first_split - overlap : second_split],
            rows[second_split - overlap :],
        )

        def resume():
            start_query(
                ParquetSource(str(tmp_path / "landing")).stream(spark, table)
            ).awaitTermination()

        for batch, stop_after_commit in zip(batches, (True, False, None)):
            write_landing_file(tmp_path / "landing", batch)
            if stop_after_commit is None:
                resume()
            else:
                with stop_at_commit(after=stop_after_commit), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    resume()
        resume()

    return run


def in_the_busiest_second(messages):
    arrival_times = messages["arrival_ts"].to_pylist()
    burst_start = min(
        range(len(arrival_times) - 1000),
        key=lambda index: arrival_times[index + 1000] - arrival_times[index],
    )
    return burst_start + 300, burst_start + 800


def test_stream_with_committed_batches_fails_without_checkpoint(
    spark, warehouse, tmp_path
):
    with warehouse.transaction() as transaction:
        transaction.count(BATCH_COUNTER, {"event_dedup": 1})
    with pytest.raises(RuntimeError, match="checkpoint"):
        start_event_dedup(
            ParquetSource(str(tmp_path / "landing")).stream(
                spark, tables.DOMAIN_EVENTS
            ),
            warehouse,
        )


def test_gateway(spark, folder, warehouse, topics, run_with_stops):
    run_with_stops(
        tables.SENSOR_MESSAGES,
        ["arrival_ts", "message_seq"],
        lambda stream: start_gateway(
            stream, topics, warehouse, schedule=RUN_ONCE_SCHEDULE
        ),
        in_the_busiest_second,
    )
    outcomes_df = gateway.get_message_outcomes(
        topics.read(spark), warehouse.read(tables.QUARANTINE)
    )
    assert_same_rows(outcomes_df, run_duckdb(folder, ingest.GATEWAY_INGEST_STREAM_SQL))


def test_reading_store(spark, folder, warehouse, topics, run_with_stops):
    devices_df = read_table(spark, folder, tables.DEVICES)
    run_with_stops(
        tables.SENSOR_MESSAGES,
        ["message_seq"],
        lambda stream: start_reading_store(
            stream, lambda: devices_df, warehouse, topics, RUN_ONCE_SCHEDULE
        ),
    )
    logs_df = warehouse.read(tables.TRACED_LOGS)
    assert_same_rows(logs_df, run_duckdb(folder, ingest.READING_STORE_STREAM_SQL))
    outbox_ids_df = warehouse.read(tables.OUTBOX_EVENTS).select(
        col("aggregate_id").cast("long").alias("log_id")
    )
    assert_same_rows(logs_df, outbox_ids_df)
    assert_same_rows(logs_df, topics.read(spark).select(col("seq").alias("log_id")))


def test_end_to_end(spark, folder, warehouse, run_with_stops):
    devices_df = read_table(spark, folder, tables.DEVICES)
    run_with_stops(
        tables.SENSOR_MESSAGES,
        ["arrival_ts", "message_seq"],
        lambda stream: start_end_to_end(
            stream, lambda: devices_df, warehouse, schedule=RUN_ONCE_SCHEDULE
        ),
        in_the_busiest_second,
    )
    assert_same_rows(
        warehouse.read(tables.DAILY_STATS),
        run_duckdb(folder, ingest.TELEMETRY_END_TO_END_SQL),
    )
    counts = warehouse.progress(END_TO_END_JOB)
    total = read_table(spark, folder, tables.SENSOR_MESSAGES).count()
    assert sum(counts.values()) == total
    assert (
        warehouse.read(tables.SENSOR_LOGS).count()
        == warehouse.read(tables.OUTBOX_EVENTS).count()
    )
    assert warehouse.read(tables.QUARANTINE).count() == total - counts["stored"]


def test_daily_stats(folder, warehouse, run_with_stops):
    run_with_stops(
        tables.SENSOR_LOGS,
        ["log_id"],
        lambda logs: reading_stats.start_daily_stats(
            logs, warehouse, RUN_ONCE_SCHEDULE
        ),
    )
    stats_df = warehouse.read(tables.DAILY_STATS)
    assert_same_rows(
        stats_df, run_duckdb(folder, rollups.DAILY_STATS_REFRESH_STREAM_SQL)
    )
    assert stats_df.select("stat_id").dropna().distinct().count() == stats_df.count()


def test_sliding_stats(folder, warehouse, run_with_stops):
    run_with_stops(
        tables.SENSOR_LOGS,
        ["log_id"],
        lambda logs: reading_stats.start_sliding_stats(logs, warehouse),
    )
    windows_df = rollup.compute_sliding_statistics(
        warehouse.read(tables.SLIDING_TOTALS)
    )
    assert_same_rows(
        windows_df, run_duckdb(folder, rollups.SLIDING_24H_STATS_STREAM_SQL)
    )


def test_device_state(folder, warehouse, run_with_stops):
    run_with_stops(
        tables.SENSOR_LOGS,
        ["log_id"],
        lambda logs: reading_stats.start_device_state(logs, warehouse),
    )
    assert_same_rows(
        warehouse.read(tables.DEVICE_STATE),
        run_duckdb(folder, rollups.DEVICE_RUNNING_STATE_SQL),
    )


def test_threshold_alerts(spark, folder, warehouse, run_with_stops):
    rules_df = spark.sql(alerts.STANDARD_ALERT_RULES)
    run_with_stops(
        tables.SENSOR_LOGS,
        ["log_id"],
        lambda logs: reading_stats.start_threshold_alerts(logs, rules_df, warehouse),
    )
    alerts_df = warehouse.read(tables.ALERTS)
    assert_same_rows(
        alerts_df, alerts.threshold_alert_stream(spark, str(folder)).drop("log_id")
    )
    assert alerts_df.select("alert_id").distinct().count() == alerts_df.count()


def test_read_models(folder, warehouse, run_with_stops):
    run_with_stops(
        tables.DOMAIN_EVENTS,
        ["event_seq"],
        lambda events: start_read_models(events, warehouse, schedule=RUN_ONCE_SCHEDULE),
        overlap=50,
    )
    assert_same_rows(
        warehouse.read(tables.DEVICE_SUMMARY),
        run_duckdb(folder, read_models.READ_MODEL_STREAM_SQL),
    )
    assert_same_rows(
        warehouse.read(tables.LOG_SUMMARY),
        run_duckdb(folder, read_models.LOG_SUMMARY_STREAM_SQL),
    )
    assert_same_rows(
        warehouse.read(tables.DAILY_STATS_VIEW),
        run_duckdb(folder, read_models.DAILY_STATS_VIEW_STREAM_SQL),
    )
    assert_same_rows(
        warehouse.read(tables.ALERT_VIEW),
        run_duckdb(folder, read_models.ALERT_VIEW_STREAM_SQL),
    )
    assert_same_rows(
        warehouse.read(tables.PROCESSED_EVENTS),
        run_duckdb(folder, read_models.EVENT_DEDUP_LEDGER_SQL),
    )


def test_event_dedup(folder, warehouse, run_with_stops):
    run_with_stops(
        tables.DOMAIN_EVENTS,
        ["event_seq"],
        lambda events: start_event_dedup(events, warehouse),
        overlap=50,
    )
    expected = run_duckdb(folder, read_models.EVENT_DEDUP_LEDGER_SQL)
    assert_same_rows(warehouse.read(tables.EVENT_LEDGER), expected)
    assert_same_rows(
        warehouse.read(tables.FIRST_SEEN_EVENTS).withColumnRenamed(
            "event_seq", "first_seq"
        ),
        expected,
    )
    assert warehouse.read(tables.EVENT_LEDGER).filter(
        "processing_time_ms >= 0"
    ).count() == len(expected)


def test_fanout(spark, folder, warehouse, topics, run_with_stops):
    actions = stream_table(spark, folder, tables.USER_ACTIONS)
    run_with_stops(
        tables.DOMAIN_EVENTS,
        ["event_seq"],
        lambda events: start_fanout(events, actions, topics, warehouse),
        overlap=50,
    )
    assert_same_rows(
        deliveries_from_records(topics.read(spark)),
        run_duckdb(folder, live_feed.LIVE_FANOUT_STREAM_SQL),
    )
    missing_device_sql = "SELECT DISTINCT event_seq FROM domain_events WHERE coalesce(event_data ->> 'device_id', '') = ''"
    assert warehouse.progress(FANOUT_JOB)["dropped_without_device"] == len(
        run_duckdb(folder, missing_device_sql)
    )


def test_event_buffer(folder, warehouse, run_with_stops):
    run_with_stops(
        tables.DOMAIN_EVENTS,
        ["event_seq"],
        lambda events: start_event_buffer(events, warehouse),
        overlap=50,
    )
    all_buffered_df = get_buffered_events(
        warehouse.read(tables.EVENT_BUFFER), count=1000
    )
    assert_same_rows(
        all_buffered_df, run_duckdb(folder, live_feed.EVENT_RING_BUFFER_SQL)
    )


@pytest.mark.parametrize("order", [["sent_at"], ["chat_text"]], ids=["in time", "late"])
def test_chat_sessions(folder, warehouse, run_with_stops, order):
    run_with_stops(
        tables.CHAT_MESSAGES,
        order,
        lambda messages: start_chat_sessions(messages, warehouse),
    )
    sessions_df = chat_history.with_expired_flag(
        warehouse.read(tables.CHAT_SESSIONS), NOW
    )
    assert_same_rows(sessions_df, run_duckdb(folder, assistant.CHAT_SESSION_STREAM_SQL))
