"""Boundary tests that run queries on small hand-written inputs. The chat turns are synthetic."""

import hashlib
import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sensorloom import tables
from sensorloom.operators import fleet
from sensorloom.queries.catalog import get_all_queries
from sensorloom.queries.export import NOW, START
from tests.support import (
    T0,
    make_arrow_table,
    frame,
    timestamp_at,
    session_settings,
    sorted_tuples,
)

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a named query on the given input tables and returns its sorted rows."""

    def run_query(query_name, **input_tables):
        for name, rows in input_tables.items():
            pq.write_table(
                make_arrow_table(getattr(tables, name.upper()), rows),
                tmp_path / f"{name}.parquet",
            )
        rows = get_all_queries()[query_name](spark, str(tmp_path))
        return sorted_tuples(rows, *rows.columns)

    return run_query


def numbered(id_column, defaults, *rows):
    return [{id_column: index, **defaults, **row} for index, row in enumerate(rows)]


def messages(*rows):
    defaults = {
        "arrival_ts": T0,
        "topic": "iot/sensors",
        "payload": b'{"device_id": "a"}',
    }
    return numbered("message_seq", defaults, *rows)


def readings(*rows):
    return numbered("log_id", {"device_id": "a", "reading_ts": T0}, *rows)


def events(*rows):
    return [
        {"event_id": f"e{row['event_seq']}", **row}
        for row in numbered("event_seq", {"event_ts": T0}, *rows)
    ]


def test_ingestion_metrics(result):
    message_rows = messages(
        *[{}] * 10,
        {"arrival_ts": timestamp_at(1) - ONE_MICROSECOND},
        {"arrival_ts": timestamp_at(1)},
        {"payload": b"{}"},
        {"payload": b"[]"},
        {"topic": "iot/sensorsx"},
    )
    attempts = numbered(
        "attempt_id",
        {"attempted_at": T0, "succeeded": False},
        *(
            {"message_seq": 0},
            {"message_seq": 0, "succeeded": True},
            {"message_seq": 10},
            {"message_seq": 1},
        ),
        {"message_seq": 1, "succeeded": True, "attempted_at": T0 - ONE_MICROSECOND},
    )
    assert result(
        "ingestion_metrics", sensor_messages=message_rows, send_attempts=attempts
    ) == [
        (False, "a", 12, 10, 1, 1000 / 12),
        (False, "unknown", 1, 1, 0, 100),
        (True, "all", 13, 11, 1, 1100 / 13),
    ]


def test_duplicate_json_keys_parse_identically_in_batch_and_streaming_regardless_of_session_config(
    spark, result
):
    input_tables = {
        "devices": [{"device_id": "a"}],
        "sensor_messages": messages(
            {"payload": b'{"device_id": "a", "temperature": 1, "temperature": 2}'}
        ),
    }
    for query_name, expected in (
        ("reading_quarantine", []),
        ("reading_store_stream", [2]),
    ):
        with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
            assert [row[4] for row in result(query_name, **input_tables)] == expected


def test_event_delivery_audit(result):
    correlation_ids = {
        "blank": "",
        "lost": "L",
        "number": 5,
        "once": "o",
        "twice": "t",
        "again": "r",
    }
    outbox = [
        {
            "event_id": event_id,
            "event_type": "x",
            "published": True,
            "metadata": json.dumps({"correlation_id": correlation_id}),
        }
        for event_id, correlation_id in correlation_ids.items()
    ]
    event_rows = events(
        *(
            {"event_id": event_id, "metadata": {"correlation_id": correlation_id}}
            for event_id, correlation_id in zip("abbcdefg", "ottrrl5 ")
        )
    )
    unpublished = {**outbox[3], "event_id": "waiting", "published": None}
    audit = result(
        "event_delivery_audit",
        outbox_events=[*outbox, unpublished],
        domain_events=event_rows + event_rows[:1],
    )
    assert audit == [
        ("again", "x", 2, 2, 3, "republished"),
        ("blank", "x", 0, 0, None, "untraceable"),
        ("lost", "x", 0, 0, None, "lost"),
        ("number", "x", 0, 0, None, "untraceable"),
        ("once", "x", 1, 1, 0, "once"),
        ("twice", "x", 2, 1, 1, "redelivered"),
    ]


def test_device_quality_scorecard(result):
    logs = readings(
        {"reading_ts": START - ONE_MICROSECOND, "pressure": 899.99},
        {
            "reading_ts": START,
            "temperature": -50,
            "humidity": 100,
            "created_at": START + timedelta(hours=1),
        },
        {
            "reading_ts": START,
            "signal_strength": -1,
            "created_at": START + timedelta(hours=1) + ONE_MICROSECOND,
        },
        {"reading_ts": NOW, "battery_level": 0},
        {"device_id": "b", "reading_ts": NOW, "humidity": -1, "pressure": 1},
        {"device_id": "b", "reading_ts": NOW + ONE_MICROSECOND, "pressure": 1100},
        {"device_id": "A"},
    )
    assert result(
        "device_quality_scorecard",
        devices=[{"device_id": name} for name in "abc"],
        sensor_logs=logs,
    ) == [
        ("a", 4, 1, 1, 1, 1, (NOW - START).total_seconds()),
        ("b", 2, 1, 0, 0, 0, None),
        ("c", 0, 0, 0, 0, 0, None),
    ]


def test_alert_response_report(result):
    alerts = numbered(
        "alert_id",
        {"device_id": "a", "severity": "info", "alert_ts": T0, "acknowledged": True},
        {
            "acknowledged_at": timestamp_at(0),
            "resolved": True,
            "resolved_at": timestamp_at(7),
        },
        {
            "acknowledged_at": timestamp_at(2.5),
            "resolved": True,
            "resolved_at": T0 - ONE_MICROSECOND,
        },
        {
            "acknowledged_at": T0 - ONE_MICROSECOND,
            "resolved": False,
            "resolved_at": timestamp_at(1),
        },
        {
            "acknowledged": None,
            "acknowledged_at": timestamp_at(99),
            "alert_ts": timestamp_at(-5),
        },
        {"severity": "Info", "resolved": True},
        {"device_id": "stranger"},
    )
    assert result(
        "alert_response_report",
        devices=[{"device_id": "a", "device_type": "t"}],
        alerts=alerts,
    ) == [
        ("t", "Info", 1, 0, 0, None, None, None),
        ("t", "info", 4, 2, 1, timestamp_at(-5), 1.25, 7),
    ]


def test_conversation_context(result):
    turns = numbered(
        "chat_seq",
        {"session_id": "s", "sent_at": T0, "speaker": "assistant"},
        {"speaker": "user", "chat_text": "last", "sent_at": timestamp_at(1)},
        {"speaker": "user", "chat_text": "first"},
        *({"chat_text": text} for text in ("1", None, "3\n", "4", "5")),
        {"speaker": "User", "chat_text": "6"},
        {"session_id": "S", "chat_text": "elsewhere"},
    )
    context = (
        "ASSISTANT: 1\nASSISTANT: \nASSISTANT: 3\n\nASSISTANT: 4\nASSISTANT: 5\nUSER: 6"
    )
    assert result("conversation_context", chat_messages=turns) == [
        (0, "s", 6, context),
        (1, "s", 0, ""),
    ]


def test_query_fingerprints(result):
    turns = numbered(
        "chat_seq",
        {"session_id": "s", "sent_at": T0},
        {"sql_text": " SELECT　'Ä  B'\n"},
        {"sql_text": "select 'ä b'", "session_id": "t", "sent_at": timestamp_at(9)},
        *({"sql_text": text} for text in ("select 'ä b'", " \t", None)),
    )
    key = "query:" + hashlib.sha256("select 'ä b'".encode()).hexdigest()
    assert result("query_fingerprints", chat_messages=turns) == [
        (key, "select 'ä b'", 3, 2, T0, timestamp_at(9))
    ]


def test_sliding_windows_are_start_inclusive_and_end_exclusive(result):
    logs = readings(
        {"reading_ts": T0 - ONE_MICROSECOND, "temperature": 1}, {"temperature": 2}, {}
    )
    window_ends = [T0 + timedelta(hours=6 * step) for step in range(5)]
    assert result("sliding_24h_stats_stream", sensor_logs=logs) == [
        ("a", window_ends[0], 1, 1, None, 1, 1),
        *(("a", end, 3, 1.5, None, 1, 2) for end in window_ends[1:4]),
        ("a", window_ends[4], 2, 2, None, 2, 2),
    ]


def test_device_state_uses_last_ingested_reading_even_if_late_and_null(result):
    logs = readings(
        {"temperature": 5}, {"temperature": 5}, {"reading_ts": datetime(1970, 1, 1)}
    )
    assert result("device_running_state", sensor_logs=logs) == [
        ("a", 2, datetime(1970, 1, 1), *[None] * 4, 3)
    ]


def test_event_ring_buffer(result):
    device_event = {
        "event_data": '{"device_id": "a"}',
        "event_id": "same",
        "event_type": "x",
    }
    invalid_id_events = (
        {"event_data": text}
        for text in ('{"device_id": ""}', '{"device_id": 5}', '["a"]')
    )
    event_rows = events(
        {**device_event, "event_ts": NOW}, *[device_event] * 100, *invalid_id_events
    )
    buffered = result("event_ring_buffer", domain_events=event_rows + event_rows[90:])
    assert [row[:3] for row in buffered] == [
        ("a", position, 101 - position) for position in range(1, 101)
    ]


def test_recent_processing_times(result):
    tied_rows = [{"processing_ms": 1.5}] * 1000
    message_rows = messages(
        {"arrival_ts": NOW, "processing_ms": 0.0}, *tied_rows, {"arrival_ts": NOW}
    )
    latest = result("recent_processing_times", sensor_messages=message_rows)
    assert (latest[:2], latest[-1]) == (
        [(1, 0, NOW, 0), (2, 1000, T0, 1.5)],
        (1000, 2, T0, 1.5),
    )


def test_outbox_backlog(result):
    states = [
        (True, 5, -9),
        (False, 2, 1),
        (False, 0, 2),
        (False, 3, -1),
        (None, 0, -1),
        (False, None, -1),
    ]
    outbox = [
        {
            "event_type": "x",
            "published": p,
            "retry_count": n,
            "created_at": timestamp_at(s),
        }
        for p, n, s in states
    ]
    assert result("outbox_backlog", outbox_events=outbox) == [
        ("x", 1, 2, 3, timestamp_at(1))
    ]


def test_silent_devices(result):
    cutoff = NOW - timedelta(hours=24)
    devices = [
        *({"device_id": name, "status": "active"} for name in "abcd"),
        {"device_id": "e", "status": "inactive"},
    ]
    logs = readings(
        {"created_at": cutoff},
        {"device_id": "b", "created_at": cutoff + ONE_MICROSECOND},
        {"device_id": "c"},
    )
    silent_devices = result("silent_devices", devices=devices, sensor_logs=logs)
    assert [(row[0], row[-1]) for row in silent_devices] == [("a", cutoff), ("d", None)]


def test_alert_view(result):
    alert = {"alert_id": 1, "device_id": "a", "alert_type": "hot", "severity": "Info"}
    variants = [
        {"device_id": ""},
        {
            "threshold_value": -2.675,
            "actual_value": 1e8,
            "timestamp": "2024-01-01T05:00:00+02:00",
            "resolved": True,
        },
        {"message": "later"},
        {
            "alert_id": 2,
            "message": 5,
            "actual_value": "7",
            "timestamp": "soon",
            "acknowledged": "true",
        },
        {"alert_id": 3.5},
        {"alert_id": 4, "severity": None},
    ]
    event_rows = events(
        *(
            {"event_type": "alert.created", "event_data": json.dumps(alert | overrides)}
            for overrides in variants
        )
    )
    assert result("alert_view_stream", domain_events=event_rows) == [
        (
            1,
            1,
            "a",
            "hot",
            "Info",
            None,
            Decimal("-2.68"),
            None,
            datetime(2024, 1, 1, 5),
            False,
            True,
        ),
        (2, 3, "a", "hot", "Info", None, None, None, T0, False, False),
    ]


def test_trend_does_not_overflow_on_max_integer_values(spark):
    logs = frame(
        spark,
        tables.SENSOR_LOGS,
        readings({"signal_strength": 2**31 - 1}, {"signal_strength": 2**31 - 2}),
    )
    assert sorted_tuples(
        fleet.compute_trend(logs, "signal_strength"), "avg_signal_strength"
    ) == [(2**31 - 1.5,)]
