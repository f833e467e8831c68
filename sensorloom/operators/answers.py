"""Translate natural-language questions into validated SQL, and suggest a chart from a result's schema."""

from collections.abc import Callable
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sensorloom.functions import sql_text
from sensorloom.functions.text import clean_prompt, is_blank, prompt_cache_key
from sensorloom.operators.chat_audit import with_disallowed_tables, with_policy_verdict
from sensorloom.operators.chat_history import MESSAGE_ORDER
from sensorloom.operators.keyed import first_per_key
from sensorloom.operators.ordered import with_previous_non_null
from sensorloom.tables import ANALYST_TABLES

# A language model: takes a batch of prompts and returns one free-text reply for each.
Model = Callable[[list[str]], list[str]]

FILTER_VALUE_COLUMN = "asked_value"

# Capture the SQL before a predicate's string literal, the literal, and the rest. A device_id predicate is preferred.
_SINGLE_VALUE_FILTERS = tuple(
    rf"(?is)\A((?:[^']*+'[^']*+')*?[^']*?\b(?:where|and)\s+(?:\w+\.)?{condition}\s*)"
    r"'([^']*+)'(\s*(?:(?:and|group|order|limit)\b.*)?)\z"
    for condition in (r"device_id\s*=", r"\w+(?:\s*=|\s+i?like)")
)
_UNQUOTED_SPACE_PATTERN = r"\s+(?=(?:[^']*+'[^']*+')*+[^']*+\z)"

# Syntax that could stop that predicate from being a simple filter on the whole statement, or could hide a quote.
_COMPLEX_SQL_PATTERN = r"""(?is)\b(?:or|case|over|filter|having|outer|left|right|full)\b|\bselect\b.*\bselect\b|["`\\]"""


def get_cached_statements(messages: DataFrame) -> DataFrame:
    """Return the most frequent reply ``sql_text`` for each question's ``cache_key``, preferring allowed statements."""
    question_key = when(
        col("speaker") == "user", prompt_cache_key(clean_prompt(col("chat_text")))
    )
    turns = messages.select(
        "session_id",
        *MESSAGE_ORDER,
        "speaker",
        "sql_text",
        question_key.alias("cache_key"),
    )
    paired_turns = with_previous_non_null(
        turns, ["session_id"], MESSAGE_ORDER, struct("cache_key"), "previous"
    )
    replies = paired_turns.filter(
        (col("speaker") == "assistant") & ~is_blank(col("sql_text"))
    )
    grouped_replies = replies.groupBy(
        "previous.cache_key",
        sql_text.strip_terminator(col("sql_text")).alias("sql_text"),
    )
    order_by = [col("refusal").isNotNull(), desc("count"), "sql_text"]
    return (
        first_per_key(
            _with_rejection_reason(grouped_replies.count()), ["cache_key"], order_by
        )
        .select("cache_key", "sql_text")
        .dropna()
    )


def generate_statements(prompts: DataFrame, model: Model) -> DataFrame:
    """Generate ``sql_text`` from ``clean_text`` for each ``cache_key``. ``model`` runs on the executors."""
    table_schemas = "\n".join(
        f"{table.name}({table.schema})" for table in ANALYST_TABLES
    )
    prompt_prefix = f"Answer with one Spark SQL SELECT statement in a fenced sql block. The tables are:\n{table_schemas}\n\n"

    @pandas_udf("string")
    def call_model(questions: pd.Series) -> pd.Series:
        return pd.Series(
            model([prompt_prefix + question for question in questions]), dtype=object
        )

    replies = prompts.select(
        "cache_key", call_model.asNondeterministic()("clean_text").alias("reply")
    )
    return replies.select(
        "cache_key", sql_text.extract_sql(col("reply")).alias("sql_text")
    )


def validate_statements(statements: DataFrame, now: datetime) -> DataFrame:
    """Add a ``refusal`` reason to rejected statements and the ``runnable`` SQL to the others.

    ``runnable`` replaces current-time functions with ``now``. Questions about a single device or location scale with
    the number of those, so such simple statements are parameterized into a shared ``template`` and an ``asked_value``.
    """
    runnable = col("runnable")
    simple_sql = when(~runnable.rlike(_COMPLEX_SQL_PATTERN), runnable)

    def extract_group(group_index: int) -> Column:
        device_match, generic_match = (
            regexp_extract(simple_sql, pattern, group_index)
            for pattern in _SINGLE_VALUE_FILTERS
        )
        return when(simple_sql.rlike(_SINGLE_VALUE_FILTERS[0]), device_match).otherwise(
            generic_match
        )

    prefix, value, suffix = map(extract_group, (1, 2, 3))
    parameterized_sql = concat(prefix, lit(f" {FILTER_VALUE_COLUMN} "), suffix)
    return (
        _with_rejection_reason(statements)
        .withColumn(
            "runnable",
            when(
                col("refusal").isNull(),
                sql_text.replace_current_time(col("sql_text"), now),
            ),
        )
        .withColumn(
            "runnable",
            coalesce(
                regexp_replace(simple_sql, _UNQUOTED_SPACE_PATTERN, " "), runnable
            ),
        )
        .withColumns(
            {
                "statement_id": sha2(runnable, 256),
                "template": when(prefix != "", parameterized_sql).otherwise(runnable),
                FILTER_VALUE_COLUMN: when(prefix != "", value),
            }
        )
    )


def suggest_chart(schema: StructType) -> dict[str, str]:
    """Return a suitable ``chart_type`` for a result schema, plus the axes unless the type is ``table``."""
    if len(schema) != 2 or not isinstance(schema[1].dataType, NumericType):
        return {"chart_type": "table"}
    x_field, y_field = schema
    axes = {"x_axis": x_field.name, "y_axis": y_field.name}
    match x_field.dataType:
        case DateType() | TimestampType() | TimestampNTZType():
            return {"chart_type": "line", **axes}
        case NumericType():
            return {"chart_type": "scatter", **axes}
        case (
            StringType()
        ) if y_field.dataType.simpleString() == "bigint" and not x_field.name.lower().endswith(
            "_id"
        ):
            return {"chart_type": "pie", **axes}
        case _:
            return {"chart_type": "bar", **axes}


def _with_rejection_reason(statements: DataFrame) -> DataFrame:
    reason = when(~col("is_valid"), col("verdict")).when(
        size("foreign_tables") > 0, "foreign_table"
    )
    return with_disallowed_tables(with_policy_verdict(statements)).select(
        *statements.columns, reason.alias("refusal")
    )
