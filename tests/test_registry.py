import json
import random

import pytest

from sensorloom.operators import devices as device_questions
from sensorloom.plans.registry import apply_requests, remove_devices
from sensorloom.tables import (
    ALERTS,
    DAILY_STATS,
    DEVICE_REQUESTS,
    DEVICES,
    OUTBOX_EVENTS,
    REFUSED_REQUESTS,
    SENSOR_LOGS,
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

DEFAULTS = {
    "device_name": "Unknown",
    "device_type": "unknown",
    "location": None,
    "status": "active",
    "metadata": {},
}
VALID_BODIES = [
    {},
    {
        "device_name": "🔋" * 255,
        "device_type": "multi",
        "location": "yard",
        "metadata": {"a": [1, None]},
    },
    {"status": None, "metadata": None, "extra": 1},
    {"device_name": "", "metadata": "text"},
]
INVALID_BODIES = {
    None: "not_an_object",
    "[]": "not_an_object",
    '{"status": "a"} x': "not_an_object",
    '{"location": 5}': "ill_typed_member",
    '{"device_type": null}': "null_name_or_type",
    json.dumps({"status": "x" * 51}): "too_long",
}


def make_request(request_id, request_type, device_id, body=None):
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(-request_id),
        "request_type": request_type,
        "device_id": device_id,
        "request_body": body,
    }


def test_batch_merge_matches_applying_requests_sequentially(spark, warehouse):
    rng = random.Random(5)
    bodies = [*map(json.dumps, VALID_BODIES * 3), *INVALID_BODIES]
    request_types = ["upsert"] * 4 + ["delete", "Delete"]
    requests = [
        make_request(
            n, rng.choice(request_types), f"d{rng.randrange(90)}", rng.choice(bodies)
        )
        for n in range(250)
    ]
    initial_devices = [
        {**dict.fromkeys(DEVICES.columns), "device_id": f"d{n}", "device_name": "old"}
        for n in range(60)
    ]

    expected = {row["device_id"]: row for row in initial_devices}
    upsert_count = 0
    rejected = []
    for row in requests:
        device_id, body = row["device_id"], row["request_body"]
        if row["request_type"] == "delete":
            expected.pop(device_id, None)
        elif row["request_type"] == "upsert" and body in INVALID_BODIES:
            rejected.append((row["request_id"], INVALID_BODIES[body]))
        elif row["request_type"] == "upsert":
            attributes = {
                name: json.loads(body).get(name, default)
                for name, default in DEFAULTS.items()
            }
            attributes["device_location"] = attributes.pop("location")
            attributes["created_at"] = (
                expected[device_id]["created_at"]
                if device_id in expected
                else row["requested_at"]
            )
            expected[device_id] = {
                "device_id": device_id,
                "updated_at": row["requested_at"],
                **attributes,
            }
            upsert_count += 1

    append_rows(warehouse, DEVICES, initial_devices)
    apply_requests(warehouse, frame(spark, DEVICE_REQUESTS, requests[:100]))
    with stop_at_commit(after=True), pytest.raises(Stopped):
        apply_requests(warehouse, frame(spark, DEVICE_REQUESTS, requests))
    assert apply_requests(warehouse, frame(spark, DEVICE_REQUESTS, requests)) == {}

    merged = [
        {**row, "metadata": json.loads(row["metadata"] or "null")}
        for row in dicts(warehouse.read(DEVICES))
    ]
    assert sorted(merged, key=lambda row: row["device_id"]) == [
        expected[device_id] for device_id in sorted(expected)
    ]
    assert (
        sorted_tuples(warehouse.read(REFUSED_REQUESTS), "request_id", "reason")
        == rejected
    )
    events = dicts(warehouse.read(OUTBOX_EVENTS))
    assert len(events) == len({event["event_id"] for event in events}) == upsert_count
    assert {(event["event_type"], event["published"]) for event in events} == {
        ("device.created", False)
    }
    assert all(
        json.loads(event["payload"])["device_id"] == event["aggregate_id"]
        for event in events
    )


@pytest.mark.parametrize("delete", [remove_devices, apply_requests])
def test_device_delete_cascades_to_dependent_tables(spark, warehouse, delete):
    device_ids = ["gone", "gone", "Gone", "gone ", "stranger"]
    append_rows(
        warehouse, DEVICES, [{"device_id": device_id} for device_id in ("gone", "Gone")]
    )
    for table, time_value in (
        (SENSOR_LOGS, T0),
        (DAILY_STATS, T0.date()),
        (ALERTS, T0),
    ):
        append_rows(
            warehouse,
            table,
            [
                {"device_id": device_id, table.dated_by: time_value}
                for device_id in device_ids
            ],
        )
    requests = [
        make_request(1, "delete", "gone"),
        make_request(2, "delete", "gone"),
        make_request(3, "delete", "stranger"),
    ]

    reports = [
        delete(warehouse, frame(spark, DEVICE_REQUESTS, requests)) for _ in range(2)
    ]
    assert sorted_tuples(warehouse.read(DEVICES), "device_id") == [("Gone",)]
    for table in (SENSOR_LOGS, DAILY_STATS, ALERTS):
        assert sorted_tuples(warehouse.read(table), "device_id") == [
            ("Gone",),
            ("gone ",),
            ("stranger",),
        ]
    if delete is remove_devices:
        deleted_counts = {"devices": 1, "sensor_logs": 2, "daily_stats": 2, "alerts": 2}
        assert reports == [deleted_counts, dict.fromkeys(deleted_counts, 0)]


def test_device_list_is_capped_at_200_rows(spark):
    devices_df = frame(spark, DEVICES, [{"device_id": f"{n:03d}"} for n in range(250)])
    result_df = device_questions.device_list(devices_df, limit=1000)
    assert sorted_tuples(result_df, "list_no", "device_id") == [
        (n + 1, f"{n:03d}") for n in range(200)
    ]
