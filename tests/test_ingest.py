"""Test the gateway and reading store with handwritten messages. Some payloads are intentionally malformed."""

import json
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from sensorloom.operators.gateway import GatewayRules, get_message_outcomes
from sensorloom.operators.live_feed import readings_from_frames
from sensorloom.operators.readings import check_readings
from sensorloom.plans.daily_rollup import roll_up_day
from sensorloom.plans.messages import quarantine_messages, rebuild_retry_queue
from sensorloom.queries.export import NOW, RUN_ONCE_SCHEDULE
from sensorloom.sources.parquet import ParquetSource
from sensorloom.streaming.ingest import (
    GATEWAY_JOB,
    READING_STORE_JOB,
    start_end_to_end,
    start_gateway,
    start_reading_store,
)
from sensorloom.streaming.runner import Schedule
from sensorloom.tables import (
    DAILY_STATS,
    DEAD_LETTERS,
    DEVICES,
    OUTBOX_EVENTS,
    QUARANTINE,
    RETRY_QUEUE,
    SEND_ATTEMPTS,
    SENSOR_LOGS,
    SENSOR_MESSAGES,
)
from tests.support import (
    T0,
    make_arrow_table,
    assert_same_rows,
    dicts,
    frame,
    write_landing_file,
    timestamp_at,
    append_rows,
    sorted_tuples,
)


def message(seq, payload, seconds=0.0, topic="iot/sensors/a"):
    payload_bytes = payload if isinstance(payload, bytes) else payload.encode()
    return {
        "message_seq": seq,
        "arrival_ts": timestamp_at(seconds),
        "topic": topic,
        "payload": payload_bytes,
    }


def make_reading_json(members=""):
    return '{"device_id": "a"' + (", " + members if members else "") + "}"


@pytest.fixture
def devices(spark):
    return frame(spark, DEVICES, [{"device_id": "a"}, {"device_id": "🔋" * 100}])


def test_rejection_reason_is_first_failed_validation_rule(spark, devices):
    cases = {
        "undecodable": [
            b"",
            b"[1]",
            b'{"device_id": "a"',
            b'{"device_id": "\xff"}',
            make_reading_json() + " x",
            "{'a': 1}",
        ],
        "bad_device_id": [
            "{}",
            '{"device_id": null}',
            '{"device_id": ""}',
            '{"device_id": 123, "metadata": 1}',
        ],
        "bad_metadata": [
            make_reading_json('"metadata": null'),
            make_reading_json('"metadata": "{}"'),
            make_reading_json('"metadata": []'),
        ],
        "bad_timestamp": [
            make_reading_json('"timestamp": null'),
            make_reading_json('"timestamp": 1706000000, "humidity": 5000'),
        ],
        "overflow": [
            make_reading_json('"temperature": 999.995, "status": "' + "x" * 51 + '"'),
            make_reading_json('"humidity": " -1e3 "'),
            make_reading_json('"pressure": 100000'),
            make_reading_json('"battery_level": 1e400'),
            make_reading_json('"signal_strength": 2147483648'),
            make_reading_json('"signal_strength": "-99999999999999999999"'),
        ],
        "long_status": [
            make_reading_json('"status": "' + "x" * 51 + '"'),
            make_reading_json('"status": ["' + "x" * 47 + '"]'),
        ],
        "unregistered": [
            '{"device_id": "A"}',
            '{"device_id": "a "}',
            '{"device_id": " "}',
        ],
    }
    cases["bad_device_id"].append(json.dumps({"device_id": "🔋" * 101}))
    expected = [
        (payload, reason) for reason, payloads in cases.items() for payload in payloads
    ]
    messages_df = frame(
        spark,
        SENSOR_MESSAGES,
        [message(seq, payload) for seq, (payload, _) in enumerate(expected)],
    )
    reasons = [
        reason
        for _, reason in sorted_tuples(
            check_readings(messages_df, devices), "message_seq", "reason"
        )
    ]
    assert [
        (payload, reason) for (payload, _), reason in zip(expected, reasons)
    ] == expected


def test_accepted_messages_are_coerced(spark, devices):
    cases = [
        ("", "reading_ts", T0),
        ("", "status", "normal"),
        ('"status": null', "status", None),
        ('"status": 7', "status", "7"),
        ('"status": "' + "🔋" * 50 + '"', "status", "🔋" * 50),
        (
            '"timestamp": "2024-01-15T10:00:00+07:00"',
            "reading_ts",
            datetime(2024, 1, 15, 10),
        ),
        ('"temperature": 2.675', "temperature", Decimal("2.68")),
        ('"temperature": -2675e-3', "temperature", Decimal("-2.68")),
        ('"temperature": 999.994', "temperature", Decimal("999.99")),
        ('"temperature": " 22.5 "', "temperature", Decimal("22.50")),
        ('"temperature": true', "temperature", Decimal("1.00")),
        ('"temperature": 1, "temperature": 2', "temperature", Decimal("2.00")),
        *(
            (f'"temperature": {value}', "temperature", None)
            for value in ('"72F"', '""', "[1]", '"true"', '"NaN"')
        ),
        ('"signal_strength": -65.7', "signal_strength", -65),
        ('"signal_strength": -2147483648.9', "signal_strength", -(2**31)),
        ('"signal_strength": " -65"', "signal_strength", -65),
        ('"signal_strength": "-65.7"', "signal_strength", None),
        ('"signal_strength": false', "signal_strength", 0),
    ]
    messages_df = frame(
        spark,
        SENSOR_MESSAGES,
        [message(seq, make_reading_json(case[0])) for seq, case in enumerate(cases)],
    )
    rows = dicts(check_readings(messages_df, devices), "message_seq")
    assert [
        (members, column, row[column]) for (members, column, _), row in zip(cases, rows)
    ] == cases
    assert {row["reason"] for row in rows} == {None}


def test_measurements_match_python_decimal_across_numeric_formats(spark, devices):
    parts = (
        ["", "-"],
        ["0", "2", "99", "999", "1000"],
        ["", ".0", ".005", ".675", ".9949999", ".995"],
    )
    numbers = [
        "".join(digits)
        for digits in product(*parts, ["", "e0", "E+1", "e-2", "e-50", "e50"])
    ]
    literals = [*numbers, *(f'"{number}"' for number in numbers)]

    def expected_result(literal):
        exact_value = Decimal(literal.strip('"'))
        if abs(exact_value) >= Decimal("999.995"):
            return None, "overflow"
        return exact_value.quantize(Decimal("0.01"), ROUND_HALF_UP), None

    messages = [
        message(seq, make_reading_json(f'"humidity": {literal}'))
        for seq, literal in enumerate(literals)
    ]
    validated_df = check_readings(frame(spark, SENSOR_MESSAGES, messages), devices)
    results = {
        literals[seq]: tuple(result)
        for seq, *result in sorted_tuples(
            validated_df, "message_seq", "humidity", "reason"
        )
    }
    assert results == {literal: expected_result(literal) for literal in literals}


def test_gateway_forwards_full_payloads_and_keeps_rate_limit_state_across_restarts(
    spark, warehouse, topics, tmp_path
):
    landing_dir, rules = tmp_path / "landing", GatewayRules(
        "iot/+/#", device_limit=2, global_limit=4
    )
    nested_json = make_reading_json(
        '"mqtt_topic": "old", "deep": {"list": [1, null, "é"]}'
    )
    first_batch = [
        message(1, nested_json, 0.5),
        message(2, '{"device_id": ""}', 0.6),
        message(3, make_reading_json(), 0.7, "other/a"),
    ]
    last_batch = [
        message(4, b"\xff", 0.8),
        message(5, make_reading_json(), 1.0),
        message(6, make_reading_json(), 1.1),
        message(7, '{"device_id": 5}', 1.2),
        message(8, '{"device_id": "b"}', 1.499999),
        message(9, make_reading_json(), 1.5),
    ]
    for batch in (first_batch, [message(0, b"", 0.75)], last_batch):
        write_landing_file(landing_dir, make_arrow_table(SENSOR_MESSAGES, batch))
        stream = ParquetSource(str(landing_dir)).stream(spark, SENSOR_MESSAGES)
        start_gateway(
            stream, topics, warehouse, rules, RUN_ONCE_SCHEDULE
        ).awaitTermination()

    outcomes_df = get_message_outcomes(topics.read(spark), warehouse.read(QUARANTINE))
    assert sorted_tuples(outcomes_df, "message_seq", "sender", "outcome", "record_key")[
        1:
    ] == [
        (1, "a", "forwarded", "a"),
        (2, "", "forwarded", None),
        (3, None, "ignored", None),
        (4, None, "undecodable", None),
        (5, "a", "forwarded", "a"),
        (6, "a", "device_limited", None),
        (7, "unknown", "forwarded", None),
        (8, "b", "global_limited", None),
        (9, "a", "forwarded", "a"),
    ]
    payload_by_seq = {
        row["message_seq"]: row["payload"] for row in first_batch + last_batch
    }
    for record in dicts(topics.read(spark)):
        assert record["topic"] == "iot_logs"
        assert json.loads(record["value"]) == {
            **json.loads(payload_by_seq[record["seq"]]),
            "mqtt_topic": "iot/sensors/a",
        }
    assert sum(warehouse.progress(GATEWAY_JOB).values()) == 10


def test_stored_reading_emits_outbox_event_and_live_feed_frame(
    spark, warehouse, topics, devices, tmp_path
):
    payload = make_reading_json(
        '"temperature": 21.5, "status": null, "metadata": {"mqtt_topic": "old", "cal": {"n": [1, null]}}'
    )
    write_landing_file(
        tmp_path / "landing",
        make_arrow_table(
            SENSOR_MESSAGES, [message(8, payload, 0.25), message(7, "{}", 0.5)]
        ),
    )
    stream = ParquetSource(str(tmp_path / "landing")).stream(spark, SENSOR_MESSAGES)
    start_reading_store(
        stream, lambda: devices, warehouse, topics, RUN_ONCE_SCHEDULE
    ).awaitTermination()

    [log], [event], [record] = map(
        dicts, (*map(warehouse.read, (SENSOR_LOGS, OUTBOX_EVENTS)), topics.read(spark))
    )
    expected_data = {
        **dict.fromkeys(
            ["humidity", "pressure", "battery_level", "signal_strength", "status"]
        ),
        "log_id": 1,
        "device_id": "a",
        "timestamp": "2024-01-30T12:00:00.250000",
        "temperature": 21.5,
        "created_at": NOW.isoformat(),
    }
    assert json.loads(log["metadata"]) == {
        "mqtt_topic": "iot/sensors/a",
        "cal": {"n": [1, None]},
    }
    assert (event["event_type"], event["aggregate_id"], event["published"]) == (
        "log.created",
        "1",
        False,
    )
    assert json.loads(event["payload"]) == expected_data
    assert json.loads(record["value"]) == {
        "type": "iot_event",
        "channel": "new_log_event",
        "data": expected_data,
    }
    assert_same_rows(
        readings_from_frames(topics.read(spark)),
        warehouse.read(SENSOR_LOGS).drop("metadata"),
    )
    assert sorted_tuples(warehouse.read(QUARANTINE), "payload", "stage", "reason") == [
        (b"{}", "storage", "bad_device_id")
    ]
    assert warehouse.progress(READING_STORE_JOB) == {"rejected": 1, "stored": 1}


def test_reading_store_picks_up_new_devices_without_restart(
    spark, warehouse, topics, devices, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        make_arrow_table(SENSOR_MESSAGES, [message(1, make_reading_json())]),
    )
    stream = ParquetSource(str(landing_dir)).stream(spark, SENSOR_MESSAGES)
    schedule = Schedule(every=timedelta(milliseconds=100))
    query = start_reading_store(
        stream, lambda: warehouse.read(DEVICES), warehouse, topics, schedule
    )
    try:
        query.processAllAvailable()
        with warehouse.transaction() as transaction:
            transaction.append(DEVICES, devices)
        write_landing_file(
            landing_dir,
            make_arrow_table(SENSOR_MESSAGES, [message(2, make_reading_json())]),
        )
        # Wait twice: the first call may return after a trigger that listed the directory just before the file landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_tuples(warehouse.read(QUARANTINE), "message_seq", "reason") == [
        (1, "unregistered")
    ]
    assert sorted_tuples(warehouse.read(SENSOR_LOGS), "log_id") == [(2,)]


def test_end_to_end_includes_existing_readings_and_handles_concurrent_write(
    spark, warehouse, devices, tmp_path
):
    append_rows(
        warehouse,
        SENSOR_LOGS,
        [{"log_id": 0, "device_id": "a", "reading_ts": T0, "temperature": 10}],
    )
    concurrent_jobs = [lambda: roll_up_day(warehouse, NOW, T0.date())]

    def load_devices():
        while concurrent_jobs:
            concurrent_jobs.pop()()
        return devices

    for seq in (1, 2):
        write_landing_file(
            tmp_path / "landing",
            make_arrow_table(
                SENSOR_MESSAGES, [message(seq, make_reading_json('"temperature": 40'))]
            ),
        )
        stream = ParquetSource(str(tmp_path / "landing")).stream(spark, SENSOR_MESSAGES)
        start_end_to_end(
            stream,
            load_devices,
            warehouse,
            GatewayRules("#", None, None),
            RUN_ONCE_SCHEDULE,
        ).awaitTermination()
    assert sorted_tuples(
        warehouse.read(DAILY_STATS), "avg_temperature", "record_count"
    ) == [(30, 3)]
    assert warehouse.read(SENSOR_LOGS).count() == 3


def test_quarantine_messages_is_idempotent(spark, warehouse, devices):
    messages_df = frame(
        spark,
        SENSOR_MESSAGES,
        [message(1, b"\xff"), message(2, make_reading_json()), message(3, b"\xff")],
    )
    for _ in range(2):
        assert quarantine_messages(warehouse, messages_df, devices) == {
            "undecodable": 2
        }
    assert sorted_tuples(warehouse.read(QUARANTINE), "message_seq", "payload") == [
        (1, b"\xff"),
        (3, b"\xff"),
    ]


def test_retries_back_off_and_dead_letter_exactly_once(spark, warehouse):
    histories = {
        1: "+-",
        2: "-",
        3: "--",
        4: "---",
        5: "----+",
        6: "--+-",
        7: "---+",
        99: "-",
    }
    attempts = [
        {
            "attempt_id": 10 * seq + attempt_no,
            "attempted_at": timestamp_at(100 * attempt_no),
            "message_seq": seq,
            "succeeded": result == "+",
            "error_text": None if seq == 4 else f"error {attempt_no}",
        }
        for seq, history in histories.items()
        for attempt_no, result in enumerate(history)
    ]
    messages_df = frame(
        spark, SENSOR_MESSAGES, [message(seq, f"payload {seq}") for seq in range(1, 9)]
    )
    for _ in range(2):
        states_df = rebuild_retry_queue(
            warehouse, messages_df, frame(spark, SEND_ATTEMPTS, attempts * 2)
        )
    assert sorted_tuples(
        states_df,
        "message_seq",
        "queue_state",
        "attempts",
        "last_error",
        "next_attempt_at",
    ) == [
        (2, "pending", 0, None, timestamp_at(0)),
        (3, "pending", 1, "error 1", timestamp_at(105)),
        (4, "pending", 2, None, timestamp_at(210)),
        (5, "dead", 3, "error 3", None),
        (6, "delivered", 1, "error 1", None),
        (7, "delivered", 2, "error 2", None),
    ]
    assert sorted_tuples(warehouse.read(RETRY_QUEUE), "payload") == [
        (b"payload 2",),
        (b"payload 3",),
        (b"payload 4",),
    ]
    assert sorted_tuples(warehouse.read(DEAD_LETTERS), "payload", "first_error") == [
        (b"payload 5", "error 0")
    ]
