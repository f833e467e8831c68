"""Tests for chat sessions, histories and audits. All chat turns are synthetic."""

import json

import pytest

from sensorloom.operators import chat_audit, chat_history, latency
from sensorloom.plans.chat import clear_histories, log_violations
from sensorloom.queries.assistant import endpoint_request_audit
from sensorloom.tables import CHAT_MESSAGES, QUERY_REQUESTS, SECURITY_LOG, USER_ACTIONS
from tests.support import run_duckdb, frame, timestamp_at, append_rows, sorted_tuples


def make_turns(*rows):
    return [
        {
            "chat_seq": seq,
            "sent_at": timestamp_at(seconds),
            "session_id": "s",
            "speaker": "user",
            **overrides,
        }
        for seq, (seconds, overrides) in enumerate(rows)
    ]


def test_session_stays_open_after_gap_of_exactly_one_hour(spark):
    rows = make_turns(
        (0, {}),
        (0, {"user_id": "second"}),
        (3600, {}),
        (7200.000001, {"user_id": "again"}),
    )
    sessions = chat_history.sessionize_intervals(
        chat_history.build_activity_intervals(frame(spark, CHAT_MESSAGES, rows))
    )
    flagged_sessions = chat_history.with_expired_flag(
        sessions, timestamp_at(10800.000001)
    )
    assert sorted_tuples(
        flagged_sessions, "started_at", "user_id", "message_count", "expired"
    ) == [
        (timestamp_at(0), "default", 3, True),
        (timestamp_at(7200.000001), "again", 1, False),
    ]


def test_zero_limit_returns_full_history(spark):
    messages = frame(
        spark, CHAT_MESSAGES, make_turns(*((-seq, {}) for seq in range(12)))
    )
    assert sorted_tuples(
        chat_history.get_last_messages(messages, 2), "history_no", "chat_seq"
    ) == [(1, 1), (2, 0)]
    full_history = [(n, 12 - n) for n in range(1, 13)]
    assert (
        sorted_tuples(
            chat_history.get_last_messages(messages, 0), "history_no", "chat_seq"
        )
        == full_history
    )


def test_clearing_history_preserves_session_and_message_count(spark, warehouse):
    messages = make_turns(
        (0, {}), (5, {}), (6, {}), (0, {"session_id": "t"}), (0, {"session_id": "S"})
    )
    append_rows(warehouse, CHAT_MESSAGES, messages)
    requests = [("s", 1), ("s", 5), ("t", 9), ("unknown", 9), (None, 9)]
    actions = [
        {
            "action_type": "clear_history",
            "session_id": key,
            "acted_at": timestamp_at(time),
        }
        for key, time in requests
    ]
    for _ in range(2):
        history_sizes = clear_histories(warehouse, frame(spark, USER_ACTIONS, actions))
        assert sorted_tuples(history_sizes, *history_sizes.columns) == [
            ("S", None, 1, 1, 4),
            ("s", timestamp_at(5), 3, 1, 2),
            ("t", timestamp_at(9), 1, 0, None),
        ]
        assert sorted_tuples(warehouse.read(CHAT_MESSAGES), "chat_seq") == [(2,), (4,)]


def test_five_minute_violation_window_includes_both_bounds(spark, warehouse):
    session_offsets = {"edge": [0, 10, 300, 300, 301], "slow": [0, 10, 20, 300.000001]}
    malicious_turn = {"speaker": "assistant", "sql_text": "select 1; drop table x"}
    rows = make_turns(
        *(
            (offset, {**malicious_turn, "session_id": name})
            for name, offsets in session_offsets.items()
            for offset in offsets
        )
    )
    for _ in range(2):
        blocked = log_violations(warehouse, frame(spark, CHAT_MESSAGES, rows))
    assert sorted_tuples(blocked, *blocked.columns) == [
        ("edge", timestamp_at(300), 4, 5)
    ]
    assert (
        sorted_tuples(warehouse.read(SECURITY_LOG), "broken_rule", "keyword")
        == [("keyword", "DROP")] * 9
    )


def test_statements_referencing_tables_outside_schema_are_flagged(spark):
    statements = [
        "SELECT * FROM public.Devices JOIN alerts USING (device_id)",
        "select * from devices where device_id in (select usename from pg_catalog.pg_user, payroll)",
        " ",
        None,
    ]
    audit = chat_audit.audit_table_references(
        frame(
            spark,
            CHAT_MESSAGES,
            make_turns(*((0, {"sql_text": sql}) for sql in statements)),
        )
    )
    assert sorted_tuples(audit, "chat_seq", "foreign_tables", "is_allowed") == [
        (0, "", True),
        (1, "payroll,pg_catalog.pg_user", False),
    ]


@pytest.mark.parametrize(
    "seconds, failures, rating",
    [
        (1.9, 0, "EXCELLENT"),
        (2, 0, "GOOD"),
        (1, 1, "FAIR"),
        (5, 0, "POOR"),
        (1, 3, "POOR"),
    ],
)
def test_rating_depends_on_latency_and_success_rate(spark, seconds, failures, rating):
    invalid_results = [(True, float("nan")), (False, float("inf")), (None, 1)]
    results = [(True, seconds)] * 9 + [(False, 99)] * failures + invalid_results
    runs = make_turns(
        *(
            (0, {"chat_text": "q", "succeeded": succeeded, "latency_s": latency_s})
            for succeeded, latency_s in results
        )
    )
    ratings = latency.compute_latency_rating(
        latency.compute_latency_by_prompt(frame(spark, CHAT_MESSAGES, runs))
    )
    assert sorted_tuples(ratings, "rating") == [(rating,)]


def test_audit_flags_requests_that_pass_keyword_check_with_disallowed_table(spark):
    statements = [
        "SELECT * FROM devices",
        "SELECT * FROM payroll",
        "DELETE FROM payroll",
        " ",
        None,
    ]
    requests = frame(
        spark,
        QUERY_REQUESTS,
        [{"query_id": key, "sql_text": sql} for key, sql in enumerate(statements)],
    )
    assert sorted_tuples(
        chat_audit.audit_query_requests(requests),
        "query_id",
        "verdict",
        "foreign_tables",
        "slips_through",
    ) == [
        (0, "valid", "", False),
        (1, "valid", "payroll", True),
        (2, "not_select", "payroll", False),
    ]


def extract_table_names(node, cte_names=frozenset()):
    """Yield the table names referenced in a DuckDB AST, excluding CTE names that are in scope."""
    if isinstance(node, list):
        for child in node:
            yield from extract_table_names(child, cte_names)
    elif isinstance(node, dict):
        if node.get("type") == "RECURSIVE_CTE_NODE":
            cte_names |= {node["cte_name"].lower()}
        for cte in node.pop("cte_map", {"map": []})["map"]:
            yield from extract_table_names(cte["value"], cte_names)
            cte_names |= {cte["key"].lower()}
        if node.get("type") == "BASE_TABLE":
            parts = (
                node[f"{part}_name"].lower() for part in ("catalog", "schema", "table")
            )
            yield from {".".join(filter(None, parts))} - cte_names
        yield from extract_table_names(list(node.values()), cte_names)


def test_table_references_in_stored_requests_match_duckdb_parser(spark, data_root):
    data_dir = data_root / "sf0.1"
    parsed = run_duckdb(
        data_dir,
        "SELECT query_id, json_serialize_sql(sql_text) FROM query_requests WHERE sql_text <> ''",
    )
    trees = {
        query_id: json.loads(tree).get("statements")
        for query_id, tree in zip(*parsed.to_pydict().values())
    }
    expected = {
        query_id: ",".join(sorted(set(extract_table_names(tree))))
        for query_id, tree in trees.items()
        if tree
    }
    actual = dict(
        sorted_tuples(
            endpoint_request_audit(spark, str(data_dir)), "query_id", "tables_named"
        )
    )
    assert len(expected) > 0.9 * len(actual)
    assert {query_id: actual[query_id] for query_id in expected} == expected
