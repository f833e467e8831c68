"""Tests for read models built from handwritten events (some deliberately malformed) and from stored tables."""

import json
from datetime import date, datetime, timedelta

import pytest

from sensorloom.clock import fixed_clock
from sensorloom.operators.events import ALERT_CREATED, LOG_CREATED
from sensorloom.plans.events import dispatch, replay_device_events
from sensorloom.queries.export import NOW
from sensorloom.sources.parquet import ParquetSource
from sensorloom.streaming.read_models import start_read_models
from sensorloom.streaming.runner import Schedule
from sensorloom.tables import (
    DAILY_STATS,
    DAILY_STATS_VIEW,
    DEVICE_SUMMARY,
    DEVICES,
    DOMAIN_EVENTS,
    IGNORED_EVENT_COUNTS,
    LOG_SUMMARY,
    SENSOR_LOGS,
)
from tests.support import (
    T0,
    make_arrow_table,
    assert_same_rows,
    frame,
    write_landing_file,
    timestamp_at,
    sorted_tuples,
)

DAY_AGO = NOW - timedelta(hours=24)


def events(*entries):
    """Build event rows from ``(event_type, data)`` tuples. An optional third item overrides the event ID."""
    return [
        {
            "event_seq": seq,
            "event_id": id_override[0] if id_override else f"id{seq}",
            "event_type": event_type,
            "event_ts": timestamp_at(seq),
            "event_data": (
                data
                if isinstance(data, str)
                else json.dumps({"device_id": "a", **data})
            ),
        }
        for seq, (event_type, data, *id_override) in enumerate(entries)
    ]


EVENT_HISTORY = events(
    ("device.updated", {"device_name": "too early"}),
    ("log.created", {"log_id": 1, "timestamp": DAY_AGO.isoformat(), "temperature": 10}),
    ("stats.updated", {"stat_id": 1, "date": "2024-01-01", "avg_humidity": 5.125}),
    (
        "device.created",
        {"device_name": "first", "device_type": "multi", "created_at": "2023-05-01"},
    ),
    (
        "log.created",
        {
            "log_id": 2,
            "timestamp": f"{NOW.isoformat()}+07:00",
            "temperature": 20.5,
            "status": None,
        },
    ),
    ("device.created", {"device_name": "second creation"}),
    ("stats.updated", {"stat_id": 2, "date": "2024-01-02", "record_count": 3}),
    ("device.updated", {"device_name": "renamed", "device_type": 5}),
    ("device.updated", {"device_name": "redelivered"}, "id0"),
    ("Device.Updated", {"device_name": "unknown type"}),
    ("stats.updated", {"stat_id": 3, "date": "2024-01-01", "record_count": 4.5}),
    ("stats.updated", {"stat_id": 4, "date": "2024-02-30"}),
    ("log.created", {"log_id": 3, "timestamp": "soon", "temperature": "30"}),
    ("log.created", {"log_id": 4.0, "timestamp": NOW.isoformat(), "temperature": 99}),
    ("log.created", {"log_id": 2, "timestamp": "2020-01-01T00:00:00", "humidity": 1}),
    ("log.created", {"log_id": 5, "device_id": ""}),
    ("log.created", "not json"),
    ("alert.created", {"alert_id": 6, "message": "hot", "severity": True}),
    (
        "log.created",
        {"log_id": 7, "device_id": "b", "timestamp": NOW.isoformat(), "temperature": 1},
    ),
    ("device.created", {"device_id": "b", "created_at": "2023-05-01T08:00:00Z"}),
)


def run_read_models(spark, warehouse, landing_dir, rows, now=NOW):
    write_landing_file(landing_dir, make_arrow_table(DOMAIN_EVENTS, rows))
    stream = ParquetSource(str(landing_dir)).stream(spark, DOMAIN_EVENTS)
    start_read_models(
        stream, warehouse, schedule=Schedule(clock=fixed_clock(now))
    ).awaitTermination()


@pytest.mark.parametrize("cuts", [[0, 20], [0, 4, 8, 20]], ids=["at once", "in parts"])
def test_events_are_applied_in_order(spark, warehouse, tmp_path, cuts):
    for start, end in zip(cuts, cuts[1:]):
        run_read_models(
            spark, warehouse, tmp_path / "landing", EVENT_HISTORY[start:end] * 2
        )

    summary_df = warehouse.read(DEVICE_SUMMARY)
    assert sorted_tuples(
        summary_df,
        "device_id",
        "device_name",
        "device_type",
        "status",
        "created_at",
        "update_count",
    ) == [
        ("a", "renamed", None, None, timestamp_at(3), 1),
        ("b", None, None, "active", datetime(2023, 5, 1, 8), 0),
    ]
    metric_columns = (
        "total_logs_count",
        "last_reading_time",
        "last_temperature",
        "avg_temperature_24h",
    )
    assert sorted_tuples(summary_df, "device_id", *metric_columns) == [
        ("a", 4, datetime(2020, 1, 1), None, 15.25),
        ("b", 0, None, None, None),
    ]
    assert sorted_tuples(
        warehouse.read(LOG_SUMMARY),
        "log_id",
        "device_name",
        "reading_ts",
        "temperature",
        "status",
    ) == [
        (1, None, DAY_AGO, 10, "normal"),
        (2, "first", NOW, 20.5, None),
        (3, "renamed", None, None, "normal"),
        (7, None, NOW, 1, "normal"),
    ]
    assert sorted_tuples(
        warehouse.read(DAILY_STATS_VIEW),
        "stat_id",
        "device_name",
        "avg_humidity",
        "record_count",
    ) == [
        (1, None, None, None),
        (2, "first", None, 3),
    ]
    streamed_summary = summary_df.toArrow()
    assert_same_rows(
        replay_device_events(warehouse, frame(spark, DOMAIN_EVENTS, EVENT_HISTORY)),
        streamed_summary,
    )


def test_24h_metrics_update_when_clock_moves_forward_or_backward(
    spark, warehouse, tmp_path
):
    timestamps = [DAY_AGO + timedelta(minutes=n * 37 % 300 - 60) for n in range(119)]
    logs = [
        {"log_id": n, "timestamp": ts.isoformat(), "temperature": n}
        for n, ts in enumerate(timestamps)
    ]
    history = events(("device.created", {}), *(("log.created", data) for data in logs))
    for step, minutes in enumerate([0, 140, 20]):
        now = NOW + timedelta(minutes=minutes)
        run_read_models(
            spark,
            warehouse,
            tmp_path / "landing",
            history[40 * step : 40 * step + 40],
            now,
        )
        recent_values = [
            n
            for n, ts in enumerate(timestamps[: 40 * step + 39])
            if ts >= now - timedelta(hours=24)
        ]
        metrics = sorted_tuples(
            warehouse.read(DEVICE_SUMMARY), "avg_temperature_24h", "min_temperature_24h"
        )
        assert metrics == [
            (sum(recent_values) / len(recent_values), min(recent_values))
        ]


def test_dispatch_keeps_malformed_events_and_counts_unknown_types(spark, warehouse):
    routes_df = dispatch(warehouse, frame(spark, DOMAIN_EVENTS, EVENT_HISTORY * 2))
    assert routes_df.count() == len(EVENT_HISTORY) - 1
    assert sorted_tuples(
        routes_df.filter("event_seq = 16"), "target_model", "device_id"
    ) == [("log_summary", None)]
    assert warehouse.read(LOG_CREATED.table).count() == 8
    assert sorted_tuples(
        warehouse.read(ALERT_CREATED.table), "alert_id", "alert_message", "severity"
    ) == [(6, "hot", None)]
    assert sorted_tuples(
        warehouse.read(IGNORED_EVENT_COUNTS), "event_type", "event_count"
    ) == [("Device.Updated", 1)]


def make_stored_tables(spark, version):
    """Build the device, log and daily stats DataFrames. Device names and metrics differ between versions."""
    attributes = {"device_name": f"name {version}", "created_at": timestamp_at(version)}
    devices = [{"device_id": device_id, **attributes} for device_id in ("a", "a ")]
    logs = [
        {
            "log_id": log_id,
            "device_id": device_id,
            "reading_ts": T0,
            "temperature": log_id,
        }
        for log_id, device_id in enumerate(["A", "a ", "a", "a"][: 2 + version])
    ]
    stats = [
        {
            "stat_id": version,
            "device_id": "a",
            "stat_date": date(2024, 1, 1),
            "max_temperature": version,
        }
    ]
    return (
        frame(spark, DEVICES, devices),
        frame(spark, SENSOR_LOGS, logs),
        frame(spark, DAILY_STATS, stats),
    )
