"""Compare query results with their reference SQL, executed in DuckDB."""

import pyarrow.parquet as pq
import pytest

from sensorloom.queries.catalog import get_all_queries, get_reference_sql
from tests.support import assert_same_rows, run_duckdb, session_settings

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

HOT_KEY_SPLIT_QUERIES = [
    "alert_response_report",
    "battery_drain_forecast",
    "conversation_context",
    "daily_stats_view_stream",
    "device_rate_limit_replay",
    "live_fanout_stream",
    "log_summary_stream",
    "logs_page",
    "outbox_relay",
    "violation_bursts",
]
TIME_SLICED_QUERIES = [
    "chat_session_stream",
    "column_range_profile",
    "daily_rollup_nightly",
    "device_quality_scorecard",
    "hourly_temperature_trend",
    "sliding_24h_stats_stream",
]


def assert_matches_duckdb(spark, data_dir, query_name):
    assert_same_rows(
        QUERIES[query_name](spark, str(data_dir)),
        run_duckdb(data_dir, get_reference_sql(QUERIES[query_name])),
    )


@pytest.fixture(scope="module")
def empty_tables(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return data_dir


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    assert_matches_duckdb(spark, data_root / "sf0.01", name)


@pytest.mark.parametrize("name", HOT_KEY_SPLIT_QUERIES)
def test_hot_key_splitting_preserves_results(spark, data_root, hot_keys, name):
    assert_matches_duckdb(spark, data_root / "sf0.01", name)


@pytest.mark.parametrize("name", TIME_SLICED_QUERIES)
def test_results_are_independent_of_session_time_zone(spark, data_root, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_matches_duckdb(spark, data_root / "sf0.001", name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    if name in WITH_SQL:
        assert_matches_duckdb(spark, empty_tables, name)
    else:
        assert QUERIES[name](spark, str(empty_tables)).isEmpty()
