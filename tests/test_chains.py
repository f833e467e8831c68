"""Tests for chained jobs running on existing data, including restarts after failures at commit boundaries."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from sensorloom import tables
from sensorloom.operators import rollup
from sensorloom.queries import chains
from sensorloom.queries.alerts import STANDARD_ALERT_RULES
from sensorloom.queries.export import (
    NOW,
    RUN_ONCE_SCHEDULE,
    create_warehouse,
    stream_table,
)
from sensorloom.sources.parquet import ParquetSource
from sensorloom.sources.uploads import Uploads
from sensorloom.streaming.chains import import_bulk, monitor_fleet, serve_read_side
from sensorloom.streaming.ingest import start_end_to_end, start_reading_store
from sensorloom.streaming.reading_stats import start_daily_stats, start_threshold_alerts
from tests.support import (
    T0,
    Stopped,
    make_arrow_table,
    assert_same_rows,
    run_duckdb,
    frame,
    write_landing_file,
    stop_at_commit,
    append_rows,
    sorted_tuples,
)


def run_with_injected_failures(job, skip_counts):
    """Fail ``job`` once per entry in ``skip_counts``, alternately before and after a commit, then run it to completion."""
    for attempt, skip in enumerate(skip_counts):
        with stop_at_commit(attempt % 2 == 1, skip), pytest.raises(
            (Stopped, StreamingQueryException)
        ) as exc_info:
            job()
        assert "Stopped" in f"{exc_info.type} {exc_info.value}"
    return job()


def test_bulk_import_loses_no_rows_to_limits_file_names_or_restarts(
    spark, warehouse, tmp_path
):
    append_rows(warehouse, tables.DEVICES, [{"device_id": "a"}])
    append_rows(
        warehouse,
        tables.SENSOR_LOGS,
        [{"log_id": 5, "device_id": "a", "reading_ts": T0, "temperature": 10}],
    )
    append_rows(
        warehouse,
        tables.DAILY_STATS,
        [{"stat_id": 9, "device_id": "a", "stat_date": T0.date(), "created_at": T0}],
    )
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "many.csv").write_text(
        "device_id,time,temperature\n" + "a,2024-01-30 01:00:00,20\n" * 1500
    )
    (upload_dir / "_few.csv").write_text(
        "id,date,temperature\na,2023-05-01,1\na,,2\nstranger,2023-05-01,3\n"
    )
    (upload_dir / "notes.txt").write_text("nothing to load\n")

    report = run_with_injected_failures(
        lambda: import_bulk(
            Uploads(upload_dir), warehouse, clock=RUN_ONCE_SCHEDULE.clock
        ),
        [0, 0, 1, 0],
    )
    assert report == {
        "refused_files": 1,
        "published": 1503,
        "stored": 1501,
        "rejected": 2,
    }
    assert (
        import_bulk(Uploads(upload_dir), warehouse, clock=RUN_ONCE_SCHEDULE.clock)
        == report
    )
    stats = sorted_tuples(
        warehouse.read(tables.DAILY_STATS),
        "stat_date",
        "record_count",
        "min_temperature",
        "created_at",
    )
    assert stats == [(date(2023, 5, 1), 1, 1, NOW), (T0.date(), 1501, 10, T0)]
    assert (
        warehouse.read(tables.SENSOR_LOGS).select("log_id").distinct().count() == 1502
    )
    assert warehouse.read(tables.OUTBOX_EVENTS).count() == 1501
    assert sorted_tuples(warehouse.read(tables.QUARANTINE), "reason") == [
        ("bad_timestamp",),
        ("unregistered",),
    ]


def test_jobs_on_adopted_tables_keep_ids_unique_and_daily_stats_complete(
    spark, data_root, topics
):
    data_dir = data_root / "sf0.001"
    warehouse = create_warehouse(
        spark, data_dir, tables.DEVICES, tables.SENSOR_LOGS, tables.DAILY_STATS
    )
    messages = stream_table(spark, data_dir, tables.SENSOR_MESSAGES)
    devices = warehouse.read(tables.DEVICES)

    def assert_stats_complete_and_ids_unique():
        logs = warehouse.read(tables.TRACED_LOGS)
        stats = warehouse.read(tables.DAILY_STATS)
        recomputed = rollup.compute_daily_statistics(
            rollup.filter_affected_device_days(
                logs, logs.dropna(subset="message_seq"), 10**4
            )
        )
        affected_stats = stats.join(recomputed, list(rollup.DAY_KEY), "left_semi")
        assert (
            sorted_tuples(affected_stats, *recomputed.columns)
            == sorted_tuples(recomputed, *recomputed.columns)
            != []
        )
        assert logs.select("log_id").distinct().count() == logs.count()
        assert stats.select("stat_id").distinct().count() == stats.count()

    start_reading_store(
        messages, lambda: devices, warehouse, topics, RUN_ONCE_SCHEDULE
    ).awaitTermination()
    new_logs = ParquetSource(f"{warehouse.root.path}/sensor_logs").stream(
        spark, tables.SENSOR_LOGS
    )
    start_daily_stats(new_logs, warehouse, RUN_ONCE_SCHEDULE).awaitTermination()
    assert_stats_complete_and_ids_unique()
    start_end_to_end(
        messages, lambda: devices, warehouse, schedule=RUN_ONCE_SCHEDULE
    ).awaitTermination()
    assert_stats_complete_and_ids_unique()


def test_consumers_process_each_message_exactly_once_across_restarts(
    spark, data_root, topics
):
    data_dir = data_root / "sf0.001"
    warehouse = create_warehouse(spark, data_dir, tables.DEVICES)
    rules = spark.sql(STANDARD_ALERT_RULES)
    messages = stream_table(spark, data_dir, tables.SENSOR_MESSAGES)
    devices = warehouse.read(tables.DEVICES)
    monitor = partial(
        monitor_fleet,
        messages,
        lambda: devices,
        rules,
        warehouse,
        topics,
        RUN_ONCE_SCHEDULE.clock,
    )
    report = run_with_injected_failures(monitor, [1, 1, 0, 1])
    expected = run_duckdb(data_dir, chains.LIVE_MONITORING_CHAIN_SQL)
    assert_same_rows(warehouse.read(tables.DEVICE_STATE), expected.select(range(5)))
    alert_count = sum(
        row["warning_alerts"] + row["critical_alerts"] for row in expected.to_pylist()
    )
    assert (topics.read(spark).count(), warehouse.read(tables.ALERTS).count()) == (
        report["stored"],
        alert_count,
    )
    assert (
        warehouse.read(tables.SLIDING_TOTALS).groupBy().sum("record_count").first()[0]
        == 4 * report["stored"]
    )


def test_read_side_applies_each_reading_exactly_once_across_restarts(
    spark, data_root, warehouse, topics
):
    data_dir = data_root / "sf0.001"
    source_warehouse = create_warehouse(
        spark, data_dir, tables.DEVICES, tables.SENSOR_LOGS, tables.DAILY_STATS
    )
    messages = stream_table(spark, data_dir, tables.SENSOR_MESSAGES)
    report = run_with_injected_failures(
        lambda: serve_read_side(
            messages, source_warehouse, topics, warehouse, RUN_ONCE_SCHEDULE.clock
        ),
        [1, 6, 1, 2],
    )
    assert (
        report["new_readings"]
        == report["published_events"]
        == report["applied_events"]
        > 0
    )
    expected = run_duckdb(data_dir, chains.READ_SIDE_END_TO_END_SQL)
    columns = [
        "device_id",
        "total_logs_count",
        "last_reading_time",
        "avg_temperature_24h",
    ]
    assert_same_rows(warehouse.read(tables.DEVICE_SUMMARY), expected.select(columns))


@pytest.mark.parametrize("split", [False, True])
def test_alert_ids_do_not_collide_for_many_rules_with_arbitrary_ids(
    spark, warehouse, tmp_path, request, split
):
    if split:
        request.getfixturevalue("hot_keys")
    rule = {
        "alert_type": "weak",
        "severity": "info",
        "measure": "signal_strength",
        "direction": "below",
    }
    rules = [
        {**rule, "rule_id": (i - 7) * 10**12, "threshold_value": -i}
        for i in range(2000)
    ]
    reading = {"device_id": "a", "reading_ts": T0, "signal_strength": -1500}
    write_landing_file(
        tmp_path / "logs",
        make_arrow_table(
            tables.SENSOR_LOGS, [{**reading, "log_id": n} for n in (-1, 2**62)]
        ),
    )
    append_rows(warehouse, tables.ALERTS, [{"alert_id": 40, "alert_ts": T0}])
    logs = ParquetSource(str(tmp_path / "logs")).stream(spark, tables.SENSOR_LOGS)
    start_threshold_alerts(
        logs, frame(spark, tables.ALERT_RULES, rules), warehouse
    ).awaitTermination()
    assert sorted_tuples(warehouse.read(tables.ALERTS), "alert_id") == [
        (alert_id,) for alert_id in range(40, 3041)
    ]
