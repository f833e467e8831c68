"""Audit user prompts to the data assistant and the SQL it generated."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    size,
    struct,
    when,
)

from sensorloom.functions import sql_text
from sensorloom.functions.table_names import strip_comments_and_literals, tables_named
from sensorloom.functions.text import (
    MAX_PROMPT_LENGTH,
    clean_prompt,
    is_blank,
    prompt_cache_key,
    strip_control_characters,
)
from sensorloom.functions.times import epoch_micros, to_micros
from sensorloom.operators.ordered import with_running_total
from sensorloom.tables import ANALYST_TABLES

ALLOWED_TABLES = tuple(table.name for table in ANALYST_TABLES)
DEFAULT_SCHEMA = "public"
BURST_WINDOW = timedelta(minutes=5)
MAX_ALLOWED_VIOLATIONS = 3


def get_user_questions(messages: DataFrame) -> DataFrame:
    """Return the user messages with non-null text."""
    return messages.filter((col("speaker") == "user") & col("chat_text").isNotNull())


def filter_assistant_messages(messages: DataFrame) -> DataFrame:
    """Return the assistant's messages."""
    return messages.filter(col("speaker") == "assistant")


def clean_prompts(messages: DataFrame) -> DataFrame:
    """Return each question as sanitized for the assistant, with a truncation flag and its cache key."""
    cleaned = get_user_questions(messages).select(
        "chat_seq",
        clean_prompt(col("chat_text")).alias("clean_text"),
        (length(strip_control_characters(col("chat_text"))) > MAX_PROMPT_LENGTH).alias(
            "was_cut"
        ),
    )
    return cleaned.withColumn("cache_key", prompt_cache_key(col("clean_text")))


def extract_reply_statements(messages: DataFrame) -> DataFrame:
    """Extract the SQL statement from each free-text reply, along with where it was found."""
    return filter_assistant_messages(messages).select(
        "chat_seq",
        sql_text.sql_location(col("chat_text")).alias("found_in"),
        sql_text.extract_sql(col("chat_text")).alias("extracted_sql"),
    )


def with_policy_verdict(statements: DataFrame) -> DataFrame:
    """Validate ``sql_text`` against the chat policy, adding ``is_valid``, ``verdict`` and the offending ``keyword``."""
    sql, verdict = col("sql_text"), col("verdict")
    return statements.withColumn("verdict", sql_text.policy_verdict(sql)).withColumns(
        {
            "is_valid": verdict == "valid",
            "keyword": when(
                verdict == "keyword", sql_text.first_forbidden_keyword(sql)
            ),
        }
    )


def with_substring_verdict(statements: DataFrame) -> DataFrame:
    """Validate ``sql_text`` by substring matching, which rejects forbidden keywords even inside identifiers."""
    is_select = sql_text.starts_with_select(col("sql_text"))
    keyword = when(is_select, sql_text.first_forbidden_fragment(col("sql_text")))
    verdict = (
        when(~is_select, "not_select")
        .when(col("keyword").isNotNull(), "keyword")
        .otherwise("valid")
    )
    validated = statements.withColumn("keyword", keyword).withColumn("verdict", verdict)
    return validated.withColumn("is_valid", col("verdict") == "valid")


def aggregate_statement_fingerprints(messages: DataFrame) -> DataFrame:
    """Return use count, session count and first and last use per statement, ignoring case and whitespace."""
    sql_messages = messages.filter(~is_blank(col("sql_text")))
    usage_stats = sql_messages.groupBy(
        sql_text.normalize(col("sql_text")).alias("normalized_sql")
    ).agg(
        count("*").alias("use_count"),
        count_distinct("session_id").alias("session_count"),
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
    )
    return usage_stats.select(
        sql_text.fingerprint(col("normalized_sql")).alias("fingerprint"), "*"
    )


def with_disallowed_tables(
    statements: DataFrame, allowlist: Collection[str] = ALLOWED_TABLES
) -> DataFrame:
    """Add the arrays ``tables_named`` (tables in ``sql_text``) and ``foreign_tables`` (those not in ``allowlist``)."""
    stripped = statements.withColumn(
        "_bare", strip_comments_and_literals(col("sql_text"))
    )
    with_tables = stripped.withColumn("tables_named", tables_named(col("_bare"))).drop(
        "_bare"
    )
    allowed_names = array(
        *(
            lit(prefix + name.lower())
            for name in allowlist
            for prefix in ("", f"{DEFAULT_SCHEMA}.")
        )
    )
    return with_tables.withColumn(
        "foreign_tables", array_except("tables_named", allowed_names)
    )


def audit_table_references(
    messages: DataFrame, allowlist: Collection[str] = ALLOWED_TABLES
) -> DataFrame:
    """List the tables each stored statement references, and which of them are not in ``allowlist``."""
    return with_disallowed_tables(
        messages.filter(~is_blank(col("sql_text"))), allowlist
    ).select(
        "chat_seq",
        "session_id",
        *(
            array_join(name, ",").alias(name)
            for name in ("tables_named", "foreign_tables")
        ),
        (size("foreign_tables") == 0).alias("is_allowed"),
    )


def audit_query_requests(
    requests: DataFrame, allowlist: Collection[str] = ALLOWED_TABLES
) -> DataFrame:
    """Return the validation ``verdict`` and referenced tables for each statement sent to the query endpoint.

    The endpoint only checks keywords. ``slips_through`` flags statements that pass that check but reference a table
    outside ``allowlist``. Requests without a statement are excluded.
    """
    sql_requests = requests.filter(~is_blank(col("sql_text")))
    return with_disallowed_tables(
        with_substring_verdict(sql_requests), allowlist
    ).select(
        "query_id",
        "user_id",
        "verdict",
        *(
            array_join(name, ",").alias(name)
            for name in ("tables_named", "foreign_tables")
        ),
        (col("is_valid") & (size("foreign_tables") > 0)).alias("slips_through"),
    )


def find_policy_violations(messages: DataFrame) -> DataFrame:
    """Return replies whose SQL violates the chat policy, with the ``broken_rule``. Replies without SQL are ignored."""
    validated = with_policy_verdict(filter_assistant_messages(messages))
    return validated.filter(~col("verdict").isin("valid", "empty")).withColumnRenamed(
        "verdict", "broken_rule"
    )


def violation_bursts(
    violations: DataFrame,
    window_duration: timedelta = BURST_WINDOW,
    max_violations: int = MAX_ALLOWED_VIOLATIONS,
) -> DataFrame:
    """Return sessions with more than ``max_violations`` violations within ``window_duration``, bounds inclusive.

    Each violation emits a +1 event at its timestamp and a -1 event just after the window ends. The session's
    running total is then the burst size, which avoids a self-join.
    """
    sent_micros = epoch_micros(col("sent_at"))
    events = array(
        struct(sent_micros.alias("instant"), lit(1).alias("step")),
        struct(
            (sent_micros + to_micros(window_duration) + 1).alias("instant"),
            lit(-1).alias("step"),
        ),
    )
    is_increment = col("step") > 0
    deltas = (
        violations.select("session_id", "sent_at", inline(events))
        .groupBy("session_id", "instant")
        .agg(
            F.sum("step").alias("change"),
            count_if(is_increment).alias("violations"),
            F.max(when(is_increment, col("sent_at"))).alias("sent_at"),
        )
    )
    running_totals = with_running_total(
        deltas, ["session_id"], ["instant"], col("change"), "burst"
    )
    sessions = running_totals.groupBy("session_id").agg(
        F.min(when(col("burst") > max_violations, col("sent_at"))).alias("blocked_at"),
        F.max("burst").alias("peak_burst"),
        F.sum("violations").alias("violation_count"),
    )
    return sessions.filter(col("peak_burst") > max_violations)
