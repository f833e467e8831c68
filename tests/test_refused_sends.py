"""Tests for relay and gateway retries when the sink rejects some records."""

from dataclasses import dataclass, field, replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from sensorloom.plans.messages import resend_due_messages
from sensorloom.plans.outbox import relay
from sensorloom.queries.export import NOW, RUN_ONCE_SCHEDULE
from sensorloom.sources.parquet import ParquetSource
from sensorloom.sources.topics import FolderTopics
from sensorloom.streaming.ingest import start_gateway
from sensorloom.tables import (
    DEAD_LETTERS,
    OUTBOX_EVENTS,
    RETRY_QUEUE,
    SEND_ATTEMPTS,
    SENSOR_MESSAGES,
)
from tests.support import (
    T0,
    Stopped,
    make_arrow_table,
    write_landing_file,
    stop_at_commit,
    append_rows,
    sorted_tuples,
)


@dataclass
class FlakyTopics:
    """Test sink that rejects the record with ``seq`` n during the first n distinctly labeled sends."""

    topics: FolderTopics
    sends: dict[str, int] = field(default_factory=dict)

    def send(self, records, label):
        attempt = self.sends.setdefault(label, len(self.sends) + 1)
        self.topics.send(records.filter(col("seq") < attempt), label)
        return records.filter(col("seq") >= attempt).withColumn(
            "error_text", lit(f"refusal {attempt}")
        )


@pytest.mark.parametrize(
    "stop", [{"skip": 1}, {"skip": 3, "after": True}], ids=["unrecorded", "recorded"]
)
def test_rejected_event_does_not_block_others_and_is_limited_to_three_attempts(
    spark, warehouse, topics, stop
):
    defaults = {
        "event_type": "log.created",
        "aggregate_id": "1",
        "created_at": T0,
        "published": False,
        "retry_count": 0,
    }
    events = [
        {"event_id": "a", "payload": f'"{"x" * 2000}"'},
        {"event_id": "b", "retry_count": 2, "last_error": "old"},
    ]
    append_rows(
        warehouse, OUTBOX_EVENTS, [defaults | overrides for overrides in events]
    )
    sink = replace(topics, max_record_bytes=1000)
    with stop_at_commit(**stop), pytest.raises(Stopped):
        relay(warehouse, sink, NOW)
    assert relay(warehouse, sink, NOW)["given_up"] == 1
    assert relay(warehouse, sink, NOW) == {"sent": 0, "given_up": 0}
    outbox_df = warehouse.read(OUTBOX_EVENTS)
    assert sorted_tuples(
        outbox_df, "event_id", "published", "published_at", "retry_count", "last_error"
    ) == [
        ("a", False, None, 3, "The record is larger than 1000 bytes."),
        ("b", True, NOW, 2, "old"),
    ]
    assert topics.read(spark).count() == 1


def test_rejected_messages_are_retried_with_backoff_then_dead_lettered(
    spark, warehouse, topics, tmp_path
):
    message = {
        "arrival_ts": T0,
        "topic": "iot/sensors/a",
        "payload": b'{"device_id": "a"}',
    }
    write_landing_file(
        tmp_path / "landing",
        make_arrow_table(
            SENSOR_MESSAGES, [{**message, "message_seq": n} for n in range(5)]
        ),
    )
    stream = ParquetSource(str(tmp_path / "landing")).stream(spark, SENSOR_MESSAGES)
    sink = FlakyTopics(topics)
    start_gateway(
        stream, sink, warehouse, schedule=RUN_ONCE_SCHEDULE
    ).awaitTermination()
    with stop_at_commit(skip=1), pytest.raises(Stopped):
        resend_due_messages(warehouse, sink, NOW)

    reports = [
        resend_due_messages(warehouse, sink, NOW + timedelta(seconds=elapsed))
        for elapsed in (0, 4.9, 5, 14.9, 15, 99)
    ]
    assert [tuple(report.values()) for report in reports] == [
        (1, 0),
        (0, 0),
        (1, 0),
        (0, 0),
        (1, 1),
        (0, 0),
    ]
    assert sorted_tuples(topics.read(spark), "seq", "key", "sent_at") == [
        (seq, "a", T0) for seq in range(4)
    ]
    dead_letters = sorted_tuples(
        warehouse.read(DEAD_LETTERS),
        "message_seq",
        "payload",
        "attempts",
        "first_error",
        "last_error",
    )
    assert (
        dead_letters == [(4, message["payload"], 3, "refusal 1", "refusal 4")]
        and warehouse.read(RETRY_QUEUE).isEmpty()
    )
    attempts = sorted_tuples(
        warehouse.read(SEND_ATTEMPTS), "message_seq", "attempt_id", "succeeded"
    )
    assert (
        "".join("-+"[succeeded] for _, _, succeeded in attempts) == "-+"
        "--+"
        "---+"
        "----"
    )
    assert len({attempt_id for _, attempt_id, _ in attempts}) == len(attempts)
