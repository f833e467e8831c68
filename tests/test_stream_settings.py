"""Tests for stateful streams in a session not created by ``build_session``. All test data is synthetic."""

import json
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from sensorloom import tables
from sensorloom.plans.outbox import publish_entities
from sensorloom.queries.catalog import get_all_queries, get_reference_sql
from sensorloom.queries.export import RUN_ONCE_SCHEDULE
from sensorloom.session import SETTINGS
from sensorloom.sources.parquet import ParquetSource, table_path
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.read_models import start_event_dedup
from sensorloom.streaming.runner import start_job
from tests.support import (
    T0,
    make_arrow_table,
    assert_same_rows,
    run_duckdb,
    write_landing_file,
    timestamp_at,
    session_settings,
    sorted_tuples,
)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_BACKED_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)

STATEFUL_QUERIES = [
    "alert_view_stream",
    "daily_view_via_topics",
    "daily_stats_view_stream",
    "device_running_state",
    "event_dedup_ledger",
    "live_fanout_stream",
    "log_summary_stream",
    "live_monitoring_chain",
    "read_model_stream",
    "read_side_end_to_end",
]


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    for name in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(name)
    return session


@pytest.fixture
def deduplicate(plain_session, warehouse, tmp_path):
    """Provide a function that deduplicates ``{event_seq: event_id}`` events and returns whether RocksDB was used."""

    def run(event_ids_by_seq):
        rows = [
            {"event_seq": seq, "event_id": event_id}
            for seq, event_id in event_ids_by_seq.items()
        ]
        write_landing_file(
            tmp_path / "landing", make_arrow_table(tables.DOMAIN_EVENTS, rows)
        )
        events = ParquetSource(str(tmp_path / "landing")).stream(
            plain_session, tables.DOMAIN_EVENTS
        )
        query = start_event_dedup(events, warehouse, RUN_ONCE_SCHEDULE)
        query.awaitTermination()
        [state_operator] = query.lastProgress.stateOperators
        return "rocksdbGetCount" in state_operator.customMetrics

    return run


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write a one-device dataset with a stored reading, a new message, a subscriber and duplicated events of four types."""
    device = {"device_id": "a", "device_name": "Attic", "device_type": "thermometer"}
    reading = {"log_id": 1, "device_id": "a", "temperature": 21.5}
    daily_stats = {
        "stat_id": 1,
        "device_id": "a",
        "avg_temperature": 21.5,
        "record_count": 1,
    }
    data_by_type = {
        "device.created": device,
        "log.created": {**reading, "timestamp": T0.isoformat()},
        "stats.updated": {**daily_stats, "date": T0.date().isoformat()},
        "alert.created": {
            "alert_id": 1,
            "device_id": "a",
            "alert_type": "low_battery",
            "severity": "warning",
        },
    }
    payload = b'{"device_id": "a", "temperature": 40}'
    rows_by_table = {
        tables.DEVICES: [device],
        tables.SENSOR_LOGS: [{**reading, "reading_ts": T0}],
        tables.DAILY_STATS: [{**daily_stats, "stat_date": T0.date()}],
        tables.SENSOR_MESSAGES: [
            {
                "message_seq": 0,
                "arrival_ts": T0,
                "topic": "iot/sensors",
                "payload": payload,
            }
        ],
        tables.USER_ACTIONS: [
            {
                "action_id": action_id,
                "acted_at": timestamp_at(-1),
                "action_type": action_type,
                "connection_id": "c",
                "device_id": "a",
            }
            for action_id, action_type in enumerate(("connect", "subscribe"))
        ],
        tables.DOMAIN_EVENTS: [
            {
                "event_seq": seq,
                "event_id": event_type,
                "event_type": event_type,
                "event_ts": T0,
                "event_data": json.dumps(data),
            }
            for seq, (event_type, data) in enumerate(2 * list(data_by_type.items()))
        ],
    }
    data_dir = tmp_path_factory.mktemp("export")
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table, rows), table_path(data_dir, table))
    return data_dir


def test_state_is_stored_in_rocksdb_and_survives_restart(warehouse, deduplicate):
    assert deduplicate({0: "a", 1: "a"})
    assert deduplicate({2: "a", 3: "b"})
    assert sorted_tuples(
        warehouse.read(tables.EVENT_LEDGER), "event_id", "first_seq"
    ) == [("a", 0), ("b", 3)]


def test_configured_state_store_provider_is_preserved_across_restarts(
    plain_session, warehouse, deduplicate
):
    with session_settings(
        plain_session, {STATE_STORE_PROVIDER_KEY: HDFS_BACKED_PROVIDER}
    ):
        assert not deduplicate({0: "a"})
    assert not deduplicate({1: "a", 2: "b"})
    assert sorted_tuples(
        warehouse.read(tables.EVENT_LEDGER), "event_id", "first_seq"
    ) == [("a", 0), ("b", 2)]


def test_session_config_is_unchanged_after_successful_or_failed_start(
    plain_session, warehouse, deduplicate
):
    plain_session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    original_conf = plain_session.conf.getAll
    deduplicate({0: "a"})
    assert plain_session.conf.getAll == original_conf

    unwatermarked_counts_df = (
        plain_session.readStream.format("rate").load().groupBy("value").count()
    )
    with pytest.raises(AnalysisException):
        start_job(
            "counts",
            unwatermarked_counts_df,
            warehouse,
            lambda batch: None,
            RUN_ONCE_SCHEDULE,
        )
    assert plain_session.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_parquet_codec_defaults_to_zstd_unless_configured(
    plain_session, export, topics, tmp_path, chosen, codec
):
    warehouse = Warehouse(plain_session, str(tmp_path / "warehouse"))
    warehouse.adopt({tables.DEVICES: table_path(export, tables.DEVICES)})
    with session_settings(plain_session, chosen):
        assert publish_entities(warehouse, topics, T0) == 1
    for output_dir in ("warehouse", "topics"):
        footers = map(pq.read_metadata, (tmp_path / output_dir).rglob("part-*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {codec}


def test_shuffle_files_are_cleaned_up_before_batch_ends(
    plain_session, warehouse, export
):
    disk_block_manager = (
        plain_session.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    leaked_files = []

    def list_shuffle_files():
        return {
            name
            for name in disk_block_manager.getAllBlocks().mkString(" ").split()
            if name.startswith("shuffle_")
        }

    def process_batch(batch):
        initial_files = list_shuffle_files()
        counts_df = batch.rows.groupBy("event_type").count()
        assert len(counts_df.collect()) == 4
        deadline = time.monotonic() + 10
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        leaked_files.append(list_shuffle_files() - initial_files)

    events = ParquetSource(table_path(export, tables.DOMAIN_EVENTS)).stream(
        plain_session, tables.DOMAIN_EVENTS
    )
    start_job(
        "counts", events, warehouse, process_batch, RUN_ONCE_SCHEDULE
    ).awaitTermination()
    assert leaked_files == [set()]


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_query_matches_reference_sql_in_plain_session(plain_session, export, name):
    query = get_all_queries()[name]
    expected = run_duckdb(export, get_reference_sql(query))
    assert expected.num_rows > 0
    assert_same_rows(query(plain_session, str(export)), expected)
