"""Queries for the data assistant: sessions, chat history, latency and audits of generated SQL."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import chat_audit, chat_history, latency
from sensorloom.operators.skew import repartition_if_needed
from sensorloom.plans.answers import answer_questions
from sensorloom.plans.chat import clear_histories, log_violations
from sensorloom.queries.export import (
    NOW,
    RUN_ONCE_SCHEDULE,
    create_warehouse,
    stream_table,
)
from sensorloom.queries.sql_parts import NOW_SQL
from sensorloom.sources.parquet import read_table
from sensorloom.streaming.chat_sessions import start_chat_sessions
from sensorloom.tables import (
    ANALYST_TABLES,
    CHAT_MESSAGES,
    CHAT_SESSIONS,
    QUERY_REQUESTS,
    USER_ACTIONS,
)

_VERDICT_COLUMNS = ("chat_seq", "is_valid", "verdict", "keyword")

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"
_NON_WORD_PATTERN = r"[^\pL\pN_]"
_SESSION_WINDOW_SQL = "PARTITION BY session_id ORDER BY sent_at, chat_seq"

_POLICY_VERDICT_CTE = rf"""judged AS (
    SELECT *, upper(regexp_extract(' ' || sql_text || ' ', '(?i){_NON_WORD_PATTERN}(DELETE|DROP|UPDATE|INSERT|ALTER|TRUNCATE|'
                    || 'GRANT|REVOKE|CREATE|EXECUTE|EXEC|REPLACE|MERGE|CALL|RENAME){_NON_WORD_PATTERN}', 1)) AS word,
           CASE WHEN sql_text IS NULL OR regexp_full_match(sql_text, '{_WHITESPACE_PATTERN}*') THEN 'empty'
                WHEN NOT regexp_matches(sql_text, '(?i)^{_WHITESPACE_PATTERN}*select') THEN 'not_select'
                WHEN word <> '' THEN 'keyword'
                WHEN regexp_matches(sql_text, '(?i)--|/\*|\*/|;|xp_|sp_|0x[0-9a-f]') THEN 'injection'
                WHEN length(sql_text) > 5000 THEN 'too_long' ELSE 'valid' END AS verdict
    FROM chat_messages WHERE speaker = 'assistant')"""


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def chat_question_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored question with its SQL, execution status, result size and suggested chart.

    No model is passed, so the SQL the assistant previously generated for the same question is reused.
    """
    warehouse = create_warehouse(spark, folder, *ANALYST_TABLES)
    return answer_questions(warehouse, read_table(spark, folder, CHAT_MESSAGES), NOW)


def chat_session_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the chat message stream, starting a new session window after an hour of inactivity."""
    warehouse = create_warehouse(spark)
    start_chat_sessions(
        stream_table(spark, folder, CHAT_MESSAGES),
        warehouse,
        schedule=RUN_ONCE_SCHEDULE,
    ).awaitTermination()
    return chat_history.with_expired_flag(warehouse.read(CHAT_SESSIONS), NOW)


CHAT_SESSION_STREAM_SQL = f"""
    WITH marked AS (
        SELECT *, sent_at > lag(sent_at) OVER ({_SESSION_WINDOW_SQL}) + INTERVAL 1 HOUR AS revived FROM chat_messages),
    numbered AS (SELECT *, count(*) FILTER (revived) OVER ({_SESSION_WINDOW_SQL}) AS life FROM marked)
    SELECT session_id, min(sent_at) AS started_at, max(sent_at) AS last_activity,
           coalesce(first(user_id ORDER BY sent_at, chat_seq), 'default') AS user_id, count(*) AS message_count,
           {NOW_SQL} > max(sent_at) + INTERVAL 1 HOUR AS expired
    FROM numbered GROUP BY session_id, life"""


def session_history_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last ten messages of each session, numbered oldest first."""
    return chat_history.get_last_messages(read_table(spark, folder, CHAT_MESSAGES))


SESSION_HISTORY_TAIL_SQL = f"""
    SELECT session_id,
           (row_number() OVER ({_SESSION_WINDOW_SQL}) - greatest(count(*) OVER (PARTITION BY session_id) - 10, 0))::INT
           AS history_no, chat_seq, sent_at, speaker, chat_text, sql_text
    FROM chat_messages QUALIFY history_no > 0"""


def conversation_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concatenated text of up to six preceding messages for each question."""
    return chat_history.conversation_context(read_table(spark, folder, CHAT_MESSAGES))


CONVERSATION_CONTEXT_SQL = f"""
    SELECT chat_seq, session_id, (count(*) OVER earlier)::INT AS context_messages,
           coalesce(string_agg(concat(upper(speaker), ': ', chat_text), chr(10)) OVER earlier, '') AS context_text
    FROM chat_messages WINDOW earlier AS ({_SESSION_WINDOW_SQL} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
    QUALIFY speaker = 'user'"""


def session_history_clear(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the chat history that users cleared and return each session's message counts before and after."""
    return clear_histories(
        create_warehouse(spark, folder, CHAT_MESSAGES),
        read_table(spark, folder, USER_ACTIONS),
    )


SESSION_HISTORY_CLEAR_SQL = """
    SELECT session_id, cleared_at, count(*) AS message_count, count(*) FILTER (kept) AS kept_count,
           first(chat_seq ORDER BY sent_at, chat_seq) FILTER (kept) AS first_kept_seq
    FROM (SELECT *, cleared_at IS NULL OR sent_at > cleared_at AS kept FROM chat_messages
          LEFT JOIN (SELECT session_id, max(acted_at) AS cleared_at FROM user_actions
                     WHERE action_type = 'clear_history' GROUP BY ALL) USING (session_id))
    GROUP BY ALL"""


def sanitize_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Strip control characters from each prompt, truncate it and compute its cache key."""
    return chat_audit.clean_prompts(read_table(spark, folder, CHAT_MESSAGES))


SANITIZE_PROMPTS_SQL = rf"""
    SELECT chat_seq, {_strip_sql("left(visible, 1000)")} AS clean_text, length(visible) > 1000 AS was_cut,
           'sql_cache:' || md5(clean_text) AS cache_key
    FROM (SELECT chat_seq, regexp_replace(chat_text, '\p{{Cc}}', '', 'g') AS visible
          FROM chat_messages WHERE speaker = 'user' AND chat_text IS NOT NULL)"""


def extract_reply_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the SQL statement from each of the assistant's free-text replies."""
    return chat_audit.extract_reply_statements(read_table(spark, folder, CHAT_MESSAGES))


EXTRACT_REPLY_SQL_SQL = f"""
    SELECT chat_seq, found_in, {_strip_sql(f"rtrim({_strip_sql('taken')}, ';')")} AS extracted_sql
    FROM (SELECT chat_seq,
                 CASE WHEN regexp_matches(chat_text, '(?is)```{_WHITESPACE_PATTERN}*sql.*```') THEN 'fence'
                      WHEN regexp_matches(' ' || chat_text || ' ', '(?i){_NON_WORD_PATTERN}select{_NON_WORD_PATTERN}') THEN 'prose'
                      ELSE 'none' END AS found_in,
                 split_part(CASE found_in
                      WHEN 'fence' THEN regexp_extract(chat_text, '(?is)```{_WHITESPACE_PATTERN}*sql(.*)', 1)
                      WHEN 'prose'
                      THEN regexp_extract(' ' || chat_text || ' ', '(?is){_NON_WORD_PATTERN}(select{_NON_WORD_PATTERN}.*)', 1)
                      ELSE '' END, '```', 1) AS taken
          FROM chat_messages WHERE speaker = 'assistant')"""


def sql_policy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each generated statement against the chat SQL policy and report the first violation, if any."""
    replies = chat_audit.filter_assistant_messages(
        read_table(spark, folder, CHAT_MESSAGES)
    )
    return chat_audit.with_policy_verdict(replies).select(*_VERDICT_COLUMNS)


SQL_POLICY_AUDIT_SQL = f"""
    WITH {_POLICY_VERDICT_CTE}
    SELECT chat_seq, verdict = 'valid' AS is_valid, verdict, if(verdict = 'keyword', word, NULL) AS keyword
    FROM judged"""


def sql_substring_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each stored statement by substring match, which rejects forbidden keywords even inside identifiers."""
    statements = read_table(spark, folder, CHAT_MESSAGES).filter("sql_text IS NOT NULL")
    return chat_audit.with_substring_verdict(statements).select(*_VERDICT_COLUMNS)


SQL_SUBSTRING_AUDIT_SQL = f"""
    SELECT chat_seq, is_select AND word IS NULL AS is_valid,
           CASE WHEN NOT is_select THEN 'not_select' WHEN word IS NULL THEN 'valid' ELSE 'keyword' END AS verdict,
           if(is_select, word, NULL) AS keyword
    FROM (SELECT chat_seq, regexp_matches(sql_text, '(?i)^{_WHITESPACE_PATTERN}*select') AS is_select,
                 list_filter(['DROP', 'DELETE', 'INSERT', 'UPDATE', 'ALTER', 'CREATE', 'TRUNCATE', 'EXEC', 'EXECUTE'],
                             lambda fragment: contains(upper(sql_text), fragment))[1] AS word
          FROM chat_messages WHERE sql_text IS NOT NULL)"""


def sql_table_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables each stored statement references and flag those outside the analyst schema."""
    return chat_audit.audit_table_references(read_table(spark, folder, CHAT_MESSAGES))


def endpoint_request_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables each query endpoint request references and flag disallowed ones that pass its validation."""
    return chat_audit.audit_query_requests(
        repartition_if_needed(read_table(spark, folder, QUERY_REQUESTS), "query_id")
    )


def query_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each statement after normalizing case and whitespace."""
    return chat_audit.aggregate_statement_fingerprints(
        read_table(spark, folder, CHAT_MESSAGES)
    )


QUERY_FINGERPRINTS_SQL = f"""
    SELECT 'query:' || sha256(normalized_sql) AS fingerprint, normalized_sql, count(*) AS use_count,
           count(DISTINCT session_id) AS session_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
    FROM (SELECT *, trim(regexp_replace(lower(sql_text), '{_WHITESPACE_PATTERN}+', ' ', 'g')) AS normalized_sql FROM chat_messages)
    WHERE normalized_sql <> '' GROUP BY ALL"""


def violation_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the security log and return the sessions with more than three violations in five minutes."""
    return log_violations(
        create_warehouse(spark), read_table(spark, folder, CHAT_MESSAGES)
    )


VIOLATION_BURSTS_SQL = f"""
    WITH {_POLICY_VERDICT_CTE}
    SELECT session_id, min(sent_at) FILTER (burst > 3) AS blocked_at, max(burst) AS peak_burst,
           count(*) AS violation_count
    FROM (SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY sent_at
                                   RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND CURRENT ROW) AS burst
          FROM judged WHERE verdict NOT IN ('valid', 'empty'))
    GROUP BY ALL HAVING max(burst) > 3"""


def latency_by_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the success rate and latency statistics for each prompt."""
    return latency.compute_latency_by_prompt(read_table(spark, folder, CHAT_MESSAGES))


LATENCY_BY_PROMPT_SQL = """
    SELECT chat_text AS prompt, count(*) AS run_count, 100 * count(seconds) / count(*) AS success_rate,
           avg(seconds) AS avg_latency, min(seconds) AS min_latency, max(seconds) AS max_latency,
           coalesce(stddev_samp(seconds), 0) AS std_latency
    FROM (SELECT chat_text, if(succeeded, latency_s, NULL) AS seconds FROM chat_messages
          WHERE speaker = 'user' AND chat_text IS NOT NULL AND succeeded IS NOT NULL AND isfinite(latency_s))
    GROUP BY ALL HAVING count(seconds) > 0"""


def latency_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an overall rating from the assistant's average latency and success rate."""
    return latency.compute_latency_rating(latency_by_prompt(spark, folder))


LATENCY_RATING_SQL = f"""
    SELECT *, CASE WHEN avg_latency < 2 AND avg_success_rate > 95 THEN 'EXCELLENT'
                   WHEN avg_latency < 3 AND avg_success_rate > 90 THEN 'GOOD'
                   WHEN avg_latency < 5 AND avg_success_rate > 80 THEN 'FAIR' ELSE 'POOR' END AS rating
    FROM (SELECT count(*) AS prompt_count, avg(p.avg_latency) AS avg_latency, min(p.avg_latency) AS min_latency,
                 max(p.avg_latency) AS max_latency, avg(success_rate) AS avg_success_rate
          FROM ({LATENCY_BY_PROMPT_SQL}) p)
    WHERE prompt_count > 0"""
