"""Test that events are deduplicated without shuffling the unique ones. All events are synthetic."""

import json
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from sensorloom import tables
from sensorloom.operators import events
from sensorloom.queries.export import RUN_ONCE_SCHEDULE
from sensorloom.scratch import get_scratch_dir
from sensorloom.sources.parquet import ParquetSource
from sensorloom.streaming.read_models import start_event_dedup, start_read_models
from tests.support import make_arrow_table, frame, write_landing_file, sorted_tuples

EVENT_COUNT = 200
NOTE_BYTES = 20_000


@pytest.fixture
def bulky_events(spark, tmp_path):
    """Return a stream of log events padded with incompressible random bytes. The first two IDs are duplicated."""
    rows = []
    for seq, event_id in enumerate([*range(EVENT_COUNT), 0, 1]):
        data = json.dumps(
            {
                "log_id": seq,
                "device_id": "a",
                "note": Random(seq).randbytes(NOTE_BYTES).hex(),
            }
        )
        rows.append(
            {
                "event_seq": seq,
                "event_id": str(event_id),
                "event_type": "log.created",
                "event_data": data,
            }
        )
    write_landing_file(
        tmp_path / "landing", make_arrow_table(tables.DOMAIN_EVENTS, reversed(rows))
    )
    return ParquetSource(str(tmp_path / "landing")).stream(spark, tables.DOMAIN_EVENTS)


def total_shuffle_bytes(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


def test_unique_events_are_not_shuffled(spark, warehouse, bulky_events):
    bytes_before = total_shuffle_bytes(spark)
    start_event_dedup(bulky_events, warehouse, RUN_ONCE_SCHEDULE).awaitTermination()
    assert 0 < total_shuffle_bytes(spark) - bytes_before < EVENT_COUNT * NOTE_BYTES / 10
    first_seen = sorted_tuples(
        warehouse.read(tables.FIRST_SEEN_EVENTS), "event_seq", "event_id"
    )
    assert first_seen == [(seq, str(seq)) for seq in range(EVENT_COUNT)]


@pytest.mark.parametrize(
    "case", ["few repeats", "too many to broadcast", "equal hashes"]
)
def test_dedup_keeps_earliest_event_per_new_id(spark, monkeypatch, case):
    if case == "too many to broadcast":
        monkeypatch.setattr(events, "_MAX_BROADCAST_HASHES", 1)
    if case == "equal hashes":
        monkeypatch.setattr(
            F, "xxhash64", lambda column: zeroifnull(length(column)) % 2
        )
    arrivals = [
        (9, "twice"),
        (1, "once"),
        (2, "twice"),
        (3, "old"),
        (4, "copy"),
        (4, "copy"),
        (6, None),
        (5, None),
    ]
    rows = [{"event_seq": seq, "event_id": event_id} for seq, event_id in arrivals]
    rows += [
        {"event_id": event_id, "is_new": True}
        for event_id in ("once", "twice", "copy", None)
    ]
    deduped_df = events.deduplicate_events(
        frame(spark, "event_seq bigint, event_id string, is_new boolean", rows)
    )
    assert sorted_tuples(deduped_df, "event_seq", "event_id") == [
        (1, "once"),
        (2, "twice"),
        (4, "copy"),
        (5, None),
    ]


def test_read_models_do_not_shuffle_event_data_or_leave_temp_files(
    spark, warehouse, bulky_events
):
    bytes_before = total_shuffle_bytes(spark)
    start_read_models(
        bulky_events, warehouse, [tables.LOG_SUMMARY], RUN_ONCE_SCHEDULE
    ).awaitTermination()
    assert 0 < total_shuffle_bytes(spark) - bytes_before < EVENT_COUNT * NOTE_BYTES / 4
    assert not list(Path(get_scratch_dir(spark)).glob("temporary-*"))
    expected = [(seq,) for seq in range(EVENT_COUNT)]
    assert sorted_tuples(warehouse.read(tables.LOG_SUMMARY), "log_id") == expected
    assert (
        sorted_tuples(warehouse.read(tables.PROCESSED_EVENTS), "first_seq") == expected
    )
