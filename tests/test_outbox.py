import json
import random
from datetime import date

import pytest

from sensorloom.operators.envelopes import open_envelopes
from sensorloom.plans.outbox import (
    apply_send_results,
    backfill_log_events,
    publish_entities,
    relay,
)
from sensorloom.queries.export import NOW
from sensorloom.tables import (
    ALERTS,
    DAILY_STATS,
    DEVICES,
    OUTBOX_EVENTS,
    SEND_ATTEMPTS,
    SENSOR_LOGS,
    TOPIC_RECORDS,
)
from tests.support import (
    T0,
    Stopped,
    dicts,
    frame,
    timestamp_at,
    stop_at_commit,
    append_rows,
    sorted_tuples,
)


def event(event_id, **overrides):
    defaults = {
        "event_type": "log.created",
        "aggregate_type": "log",
        "aggregate_id": "7 ",
        "payload": "{}",
    }
    return {
        "event_id": event_id,
        **defaults,
        "created_at": T0,
        "published": False,
        "retry_count": 0,
        **overrides,
    }


def test_relay_publishes_pending_events_as_envelopes_in_order(spark, warehouse, topics):
    payload = '{"big": 12345678901234567890.123456789, "none": null}'
    append_rows(
        warehouse,
        OUTBOX_EVENTS,
        [
            event(
                "undated",
                created_at=None,
                payload="{} cut",
                metadata='{"correlation_id": 5}',
            ),
            event(
                "second",
                payload="[1]",
                metadata='{"correlation_id": ""}',
                retry_count=2,
            ),
            event(
                "first",
                created_at=timestamp_at(-1e5),
                payload=payload,
                metadata='{"correlation_id": "kept"}',
            ),
            event("stuck", retry_count=3),
            event("unclear", published=None),
            event("uncounted", retry_count=None),
        ],
    )
    assert [relay(warehouse, topics, NOW) for _ in range(2)] == [
        {"sent": n, "given_up": 0} for n in (3, 0)
    ]

    records = dicts(topics.read(spark), "seq")
    first, second, undated = (json.loads(record["value"]) for record in records)
    assert {(record["topic"], record["key"]) for record in records} == {
        ("processing.log.created", "7 ")
    }
    assert first == {
        "event_id": "first",
        "event_type": "log.created",
        "aggregate_type": "log",
        "aggregate_id": "7 ",
        "timestamp": "2024-01-30T18:00:00",
        "service": "processing-service",
        "data": json.loads(payload),
        "metadata": {
            "version": "1.0",
            "schema_version": "1.0.0",
            "correlation_id": "kept",
        },
    }
    assert payload in records[0]["value"]
    assert (second["data"], undated["data"]) == ([1], None)
    assert (
        len(
            {
                "",
                5,
                second["metadata"]["correlation_id"],
                undated["metadata"]["correlation_id"],
            }
        )
        == 4
    )
    published_df = warehouse.read(OUTBOX_EVENTS).filter("published")
    assert sorted_tuples(published_df, "event_id", "published_at") == [
        ("first", NOW),
        ("second", NOW),
        ("undated", NOW),
    ]
    assert warehouse.read(OUTBOX_EVENTS).count() == 6


@pytest.mark.parametrize(
    "stop",
    [{}, {"after": True}, {"skip": 1}],
    ids=["early", "before sending", "before marking"],
)
def test_interrupted_relay_sends_each_event_exactly_once(
    spark, warehouse, topics, stop
):
    append_rows(warehouse, OUTBOX_EVENTS, [event("a"), event("b")])
    with stop_at_commit(**stop), pytest.raises(Stopped):
        relay(warehouse, topics, NOW)
    append_rows(warehouse, OUTBOX_EVENTS, [event("c")])
    relay(warehouse, topics, NOW)
    assert sorted_tuples(
        open_envelopes(topics.read(spark)), "event_seq", "event_id"
    ) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted_tuples(warehouse.read(OUTBOX_EVENTS), "published") == [(True,)] * 3


def test_malformed_envelopes_are_marked_unreadable(spark):
    records_df = frame(
        spark,
        TOPIC_RECORDS,
        [{"topic": "t", "seq": 1, "value": "{cut"}, {"topic": "t", "seq": 2}],
    )
    assert sorted_tuples(open_envelopes(records_df), "event_seq", "event_type") == [
        (1, "unreadable"),
        (2, "unreadable"),
    ]


def test_entities_are_published_with_all_columns_and_deterministic_ids(
    spark, warehouse, topics
):
    device = {"device_id": "a", "device_location": "yard", "metadata": "{}"}
    append_rows(
        warehouse,
        DEVICES,
        [{**device, "created_at": T0, "updated_at": timestamp_at(0.5)}],
    )
    append_rows(
        warehouse,
        DAILY_STATS,
        [{"stat_id": 1, "stat_date": date(2024, 1, 2), "avg_pressure": 1013.25}],
    )
    append_rows(
        warehouse,
        ALERTS,
        [{"alert_id": 1, "alert_message": "hot", "alert_ts": T0, "resolved": False}],
    )
    assert [publish_entities(warehouse, topics, NOW) for _ in range(2)] == [4, 4]

    sent_events = dicts(open_envelopes(topics.read(spark)), "event_seq")
    assert [row["event_type"] for row in sent_events[:2]] == [
        "device.created",
        "device.updated",
    ]
    id_pairs = [
        (row["event_id"], row["metadata"]["correlation_id"]) for row in sent_events
    ]
    assert (
        id_pairs[:4] == id_pairs[4:]
        and len({identifier for pair in id_pairs for identifier in pair}) == 8
    )
    data_by_type = {
        row["event_type"]: json.loads(row["event_data"]) for row in sent_events
    }
    assert data_by_type["device.updated"] == {
        **dict.fromkeys(["device_name", "device_type", "status"]),
        "device_id": "a",
        "location": "yard",
        "created_at": "2024-01-30T12:00:00",
        "updated_at": "2024-01-30T12:00:00.500000",
    }
    stats = data_by_type["stats.updated"]
    alert = data_by_type["alert.created"]
    assert (stats["date"], stats["avg_pressure"], len(stats)) == (
        "2024-01-02",
        1013.25,
        len(DAILY_STATS.columns),
    )
    assert (alert["message"], alert["timestamp"], alert["resolved"]) == (
        "hot",
        "2024-01-30T12:00:00",
        False,
    )


def test_backfill_inserts_missing_events_idempotently(warehouse):
    append_rows(
        warehouse,
        SENSOR_LOGS,
        [{"log_id": n, "device_id": "a", "reading_ts": T0} for n in (1, 2, 3)],
    )
    unrelated_events = [
        event("b", aggregate_id="02"),
        event("c", aggregate_id="3", event_type="device.created"),
    ]
    append_rows(
        warehouse,
        OUTBOX_EVENTS,
        [event("a", aggregate_id="1", published=True), *unrelated_events],
    )
    inserted_events = dicts(backfill_log_events(warehouse, NOW), "aggregate_id")
    assert [json.loads(row["payload"])["log_id"] for row in inserted_events] == [2, 3]
    assert (
        len({json.loads(row["metadata"])["correlation_id"] for row in inserted_events})
        == 2
    )
    assert backfill_log_events(warehouse, NOW).isEmpty()
    assert warehouse.read(OUTBOX_EVENTS).count() == 5


def test_apply_send_results_matches_sequential_reference_and_ignores_duplicates(
    spark, warehouse
):
    rng = random.Random(6)
    events = {
        str(n): event(
            str(n),
            published=rng.choice([False] * 5 + [True, None]),
            retry_count=rng.choice([-2, 0, 0, 1, 2, 3, None]),
            last_error="old",
            published_at=None,
        )
        for n in range(150)
    }
    attempts = [
        {
            "attempt_id": n,
            "attempted_at": timestamp_at(n // 50),
            "event_id": rng.choice([None, "unknown", *events]),
            "succeeded": rng.random() < 0.2,
            "error_text": rng.choice([None, f"error {n}"]),
        }
        for n in range(500)
    ]
    append_rows(warehouse, OUTBOX_EVENTS, events.values())
    for batch in (attempts[:200], attempts + attempts[::3], attempts):
        apply_send_results(warehouse, frame(spark, SEND_ATTEMPTS, batch))

    for attempt in attempts:
        row = events.get(attempt["event_id"])
        if (
            row
            and row["published"] is False
            and row["retry_count"] is not None
            and row["retry_count"] < 3
        ):
            if attempt["succeeded"]:
                row.update(published=True, published_at=attempt["attempted_at"])
            else:
                row.update(
                    retry_count=row["retry_count"] + 1, last_error=attempt["error_text"]
                )
    assert dicts(warehouse.read(OUTBOX_EVENTS).drop("metadata"), "event_id") == [
        events[key] for key in sorted(events)
    ]
