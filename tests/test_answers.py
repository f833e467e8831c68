"""Tests for batch question answering, using synthetic chat turns and a stub model."""

import json
from datetime import timedelta

import duckdb
import pytest

from sensorloom.plans.answers import answer_questions
from sensorloom.queries.assistant import chat_question_answers
from sensorloom.queries.export import NOW
from sensorloom.queries.sql_parts import NOW_SQL
from sensorloom.tables import ANSWER_ROWS, ANSWER_RUNS, CHAT_MESSAGES, SENSOR_LOGS
from tests.support import (
    dicts,
    run_duckdb,
    frame,
    timestamp_at,
    append_rows,
    sorted_tuples,
)

PLOT_SQL = "SELECT reading_ts, temperature FROM sensor_logs WHERE device_id = '{}' ORDER BY 1 DESC LIMIT 2"
EXPECTED = {
    PLOT_SQL.format("a"): ("answered", None, 2, "line"),
    PLOT_SQL.format("b"): ("answered", None, 1, "line"),
    PLOT_SQL.format("nobody"): ("answered", None, 0, "line"),
    "SELECT count(*) FROM sensor_logs WHERE device_id = 'nobody';": (
        "answered",
        None,
        1,
        "table",
    ),
    "SELECT max(device_id = 'a') AND max(log_id) > 0 FROM sensor_logs": (
        "answered",
        None,
        1,
        "table",
    ),
    "SELECT log_id FROM sensor_logs WHERE log_id = 3 OR device_id = 'a' LIMIT 9": (
        "answered",
        None,
        4,
        "table",
    ),
    "SELECT 'now()', count(*) FROM sensor_logs WHERE reading_ts >= NOW()": (
        "answered",
        None,
        1,
        "pie",
    ),
    "SELECT device_id, count(*) FROM sensor_logs GROUP BY 1": (
        "answered",
        None,
        2,
        "bar",
    ),
    "SELECT temperature, humidity FROM sensor_logs": ("answered", None, 4, "scatter"),
    "SELECT max(log_id) AS höchstwert FROM sensor_logs WHERE device_id LIKE 'a%'": (
        "answered",
        None,
        1,
        "table",
    ),
    "SELECT  max(log_id) AS höchstwert\nFROM sensor_logs WHERE device_id LIKE '_'": (
        "answered",
        None,
        1,
        "table",
    ),
    "SELECT max(log_id) AS höchstwert FROM sensor_logs WHERE device_id LIKE 'z%'": (
        "answered",
        None,
        1,
        "table",
    ),
    "SELECT (1": ("failed", "PARSE_SYNTAX_ERROR", None, None),
    "SELECT 1 / log_id FROM sensor_logs": ("failed", "DIVIDE_BY_ZERO", None, None),
    "SELECT lux FROM sensor_logs": (
        "failed",
        "UNRESOLVED_COLUMN.WITH_SUGGESTION",
        None,
        None,
    ),
    "DELETE FROM alerts": ("refused", "not_select", None, None),
    "SELECT * FROM payroll": ("refused", "foreign_table", None, None),
    " ": ("no_sql", None, None, None),
}


def make_conversation(statements):
    turns = []
    for index, sql in enumerate(statements):
        turns += [
            {"speaker": "user", "chat_text": f"question {index}"},
            {"speaker": "assistant", "sql_text": sql},
        ]
    return [
        {"chat_seq": seq, "sent_at": timestamp_at(seq), "session_id": "s", **turn}
        for seq, turn in enumerate(turns)
    ]


def test_each_question_is_validated_executed_and_assigned_a_chart_type(
    spark, warehouse
):
    readings = [
        {
            "log_id": age,
            "device_id": device,
            "reading_ts": NOW - timedelta(hours=age),
            "temperature": age,
        }
        for age, device in enumerate("aaab")
    ]
    append_rows(warehouse, SENSOR_LOGS, readings)
    answers = answer_questions(
        warehouse, frame(spark, CHAT_MESSAGES, make_conversation(EXPECTED)), NOW
    )
    outcomes = sorted_tuples(
        answers, "chat_seq", "status", "reason", "row_count", "chart_type"
    )
    assert {
        sql: outcome[1:] for sql, outcome in zip(EXPECTED, outcomes, strict=True)
    } == EXPECTED

    results = {}
    for seq, row_json in sorted_tuples(
        answers.join(warehouse.read(ANSWER_ROWS), "statement_id"),
        "chat_seq",
        "row_json",
    ):
        results.setdefault(seq // 2, []).append(list(json.loads(row_json).values()))
    assert results[0] == [
        ["2024-01-30T17:00:00.000000", 1],
        ["2024-01-30T18:00:00.000000", 0],
    ]
    assert (results[3], results[4], results[6]) == ([[0]], [[True]], [["now()", 1]])
    assert (results[9], results[10], results[11]) == ([[2]], [[3]], [[None]])
    assert (
        warehouse.read(ANSWER_RUNS).filter("template LIKE '%höchstwert%'").count() == 1
    )


def test_allowed_sql_is_preferred_over_more_frequent_malicious_sql(spark, warehouse):
    turns = make_conversation(["DROP TABLE alerts", "DROP TABLE alerts", "SELECT 1"])
    same_question_turns = [{**turn, "chat_text": "question"} for turn in turns]
    answers = answer_questions(
        warehouse, frame(spark, CHAT_MESSAGES, same_question_turns), NOW
    )
    assert (
        sorted_tuples(answers, "sql_text", "status") == [("SELECT 1", "answered")] * 3
    )


def test_model_generates_sql_only_for_new_questions(spark, warehouse):
    def stub_model(prompts):
        assert all(
            "sensor_logs(log_id" in prompt and prompt.endswith("question 1")
            for prompt in prompts
        )
        return ["Here you are:\n```sql\nSELECT 2;\n```" for _ in prompts]

    messages = frame(spark, CHAT_MESSAGES, make_conversation(["SELECT 1", None]))
    for _ in range(2):
        answers = answer_questions(warehouse, messages, NOW, stub_model)
    assert sorted_tuples(answers, "sql_text", "status", "row_count") == [
        (f"SELECT {n}", "answered", 1) for n in (1, 2)
    ]


def test_row_counts_for_stored_questions_match_duckdb(spark, data_root):
    data_dir = data_root / "sf0.001"
    answers = dicts(chat_question_answers(spark, str(data_dir)))
    assert len(answers) == len(
        run_duckdb(
            data_dir,
            "FROM chat_messages WHERE speaker = 'user' AND chat_text IS NOT NULL",
        )
    )
    row_counts = {
        answer["sql_text"]: answer["row_count"]
        for answer in answers
        if answer["status"] == "answered"
    }
    assert len(row_counts) > 10
    assert [
        (answer["reason"], answer["sql_text"])
        for answer in answers
        if answer["status"] == "failed"
    ] == []
    assert row_counts == {
        sql: len(
            run_duckdb(
                data_dir, sql.replace("NOW()", NOW_SQL).replace("now()", NOW_SQL)
            )
        )
        for sql in row_counts
    }


def test_allowed_statement_fails_only_if_it_also_fails_in_duckdb(spark, data_root):
    data_dir = data_root / "sf0.01"
    answers = chat_question_answers(spark, str(data_dir))
    assert answers.filter("status = 'answered'").count() > answers.count() / 2
    for (sql,) in sorted_tuples(answers.filter("status = 'failed'"), "sql_text"):
        with pytest.raises(duckdb.Error):
            run_duckdb(
                data_dir, sql.replace("NOW()", NOW_SQL).replace("now()", NOW_SQL)
            )
