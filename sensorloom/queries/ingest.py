"""Queries for raw message ingestion: gateway, storage, retries and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import gateway, latency
from sensorloom.operators.readings import messages_from_records
from sensorloom.operators.rollup import DAILY_METRIC_COLUMNS, DAY_KEY
from sensorloom.plans.messages import quarantine_messages, rebuild_retry_queue
from sensorloom.queries.export import (
    RUN_ONCE_SCHEDULE,
    create_topics,
    create_warehouse,
    stream_table,
)
from sensorloom.queries.sql_parts import (
    MEASURE_NAMES,
    VALUES_SQL,
    daily_statistics_sql,
    expand_template,
    json_object_sql,
    json_string_sql,
)
from sensorloom.sources.parquet import read_table
from sensorloom.sources.topics import READINGS_TOPIC
from sensorloom.streaming.ingest import (
    start_end_to_end,
    start_gateway,
    start_reading_store,
)
from sensorloom.tables import (
    DAILY_STATS,
    DEVICES,
    QUARANTINE,
    SEND_ATTEMPTS,
    SENSOR_LOGS,
    SENSOR_MESSAGES,
    TRACED_LOGS,
)


def _rate_limit_windows_sql(cte_name: str, source: str) -> str:
    """Build recursive CTEs that assign each row of ``source`` its rate-limit window start and rank in that window."""
    return f"""
    {cte_name}_times AS (
        SELECT sender, arrival_ts, lag(arrival_ts) OVER (PARTITION BY sender ORDER BY arrival_ts) AS previous
        FROM (SELECT DISTINCT sender, arrival_ts FROM {source})),
    {cte_name}_starts AS (
        SELECT sender, arrival_ts AS window_start FROM {cte_name}_times
        WHERE previous IS NULL OR arrival_ts >= previous + INTERVAL 1 SECOND
        UNION
        SELECT t.sender, t.arrival_ts FROM {cte_name}_starts s JOIN {cte_name}_times t ON t.sender = s.sender
         AND t.arrival_ts >= s.window_start + INTERVAL 1 SECOND AND t.previous < s.window_start + INTERVAL 1 SECOND),
    {cte_name} AS (
        SELECT a.sender, a.arrival_ts, message_seq, window_start,
               row_number() OVER (PARTITION BY a.sender, window_start ORDER BY a.arrival_ts, message_seq) AS place
        FROM {source} a ASOF JOIN {cte_name}_starts s ON a.sender = s.sender AND a.arrival_ts >= s.window_start)"""


PARSED_MESSAGES_CTE = f"parsed AS (SELECT *, {json_object_sql('try(decode(payload))')} AS doc FROM sensor_messages)"

GATEWAY_CTES = f"""
    decoded AS (
        SELECT *, topic = 'iot/sensors' OR starts_with(topic, 'iot/sensors/') AS ours,
               CASE WHEN ours AND doc IS NOT NULL THEN coalesce({json_string_sql("device_id")}, 'unknown') END AS sender
        FROM parsed),
    arrivals AS (FROM decoded WHERE sender IS NOT NULL),
    {_rate_limit_windows_sql("per_device", "arrivals")},
    pooled AS (SELECT 'all' AS sender, arrival_ts, message_seq FROM per_device WHERE place <= 10),
    {_rate_limit_windows_sql("overall", "pooled")},
    outcomes AS (
        SELECT message_seq, d.sender,
               CASE WHEN NOT ours THEN 'ignored' WHEN doc IS NULL THEN 'undecodable'
                    WHEN place IS NULL THEN 'device_limited' WHEN place > 1000 THEN 'global_limited'
                    ELSE 'forwarded' END AS outcome
        FROM decoded d LEFT JOIN overall USING (message_seq))"""

_NUMERIC_TEXT_SQL = r"""CASE WHEN json_type(doc, '$.@') = 'BOOLEAN' THEN (doc ->> '$.@')::BOOLEAN::INT::VARCHAR
                   WHEN regexp_full_match(trim(doc ->> '$.@'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN trim(doc ->> '$.@') END AS @_digits"""

STORAGE_CTES = rf"""
    typed AS (
        SELECT message_seq, doc, {json_string_sql("device_id")} AS device_id,
               CASE WHEN json_type(doc, '$.timestamp') IS NULL THEN arrival_ts
                    ELSE try_cast(regexp_extract({json_string_sql("timestamp")},
                         '^(\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?)(Z|[+-]\d\d:\d\d)?$', 1) AS TIMESTAMP)
               END AS reading_ts,
               {expand_template(_NUMERIC_TEXT_SQL, MEASURE_NAMES)},
               try_cast(temperature_digits AS DECIMAL(5, 2)) AS temperature,
               try_cast(humidity_digits AS DECIMAL(5, 2)) AS humidity,
               try_cast(pressure_digits AS DECIMAL(7, 2)) AS pressure,
               try_cast(battery_level_digits AS DECIMAL(5, 2)) AS battery_level,
               doc ->> '$.signal_strength' AS signal_text,
               CASE json_type(doc, '$.signal_strength')
                    WHEN 'BOOLEAN' THEN signal_text::BOOLEAN::INT
                    WHEN 'VARCHAR' THEN try_cast(regexp_extract(trim(signal_text), '^[+-]?\d+$') AS DOUBLE)
                    ELSE trunc(try_cast(signal_text AS DOUBLE)) END AS signal_strength_digits,
               try_cast(signal_strength_digits AS INT) AS signal_strength,
               CASE WHEN json_type(doc, '$.status') IS NULL THEN 'normal' ELSE doc ->> '$.status' END AS status
        FROM parsed),
    checked AS (
        SELECT *, CASE WHEN doc IS NULL THEN 'undecodable'
                       WHEN coalesce(length(device_id), 0) NOT BETWEEN 1 AND 100 THEN 'bad_device_id'
                       WHEN json_type(doc, '$.metadata') <> 'OBJECT' THEN 'bad_metadata'
                       WHEN reading_ts IS NULL THEN 'bad_timestamp'
                       WHEN {expand_template("(@ IS NULL AND @_digits NOTNULL)", (*MEASURE_NAMES, "signal_strength"), " OR ")}
                       THEN 'overflow'
                       WHEN length(status) > 50 THEN 'long_status'
                       WHEN device_id NOT IN (SELECT device_id FROM devices) THEN 'unregistered' END AS reason
        FROM typed)"""

END_TO_END_CTES = f"""{PARSED_MESSAGES_CTE}, {GATEWAY_CTES}, {STORAGE_CTES},
    stored AS (FROM checked JOIN outcomes USING (message_seq) WHERE reason IS NULL AND outcome = 'forwarded')"""


def gateway_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gateway and return each message's outcome with its forwarded record."""
    warehouse = create_warehouse(spark)
    topics = create_topics(spark)
    start_gateway(
        stream_table(spark, folder, SENSOR_MESSAGES),
        topics,
        warehouse,
        schedule=RUN_ONCE_SCHEDULE,
    ).awaitTermination()
    return gateway.get_message_outcomes(topics.read(spark), warehouse.read(QUARANTINE))


GATEWAY_INGEST_STREAM_SQL = (
    f"WITH RECURSIVE {PARSED_MESSAGES_CTE}, {GATEWAY_CTES} FROM outcomes"
)


def reading_store_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Store all valid messages from registered devices, regardless of topic, and return the log table."""
    warehouse = create_warehouse(spark)
    messages = stream_table(spark, folder, SENSOR_MESSAGES)
    query = start_reading_store(
        messages,
        lambda: read_table(spark, folder, DEVICES),
        warehouse,
        create_topics(spark),
        RUN_ONCE_SCHEDULE,
    )
    query.awaitTermination()
    return (
        warehouse.read(TRACED_LOGS)
        .select("message_seq", *SENSOR_LOGS.columns)
        .drop("created_at")
    )


READING_STORE_STREAM_SQL = f"""
    WITH {PARSED_MESSAGES_CTE}, {STORAGE_CTES}
    SELECT message_seq, device_id, reading_ts, {VALUES_SQL} FROM checked WHERE reason IS NULL"""


def telemetry_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run raw messages through the gateway and storage stages and return the resulting daily statistics."""
    warehouse = create_warehouse(spark)
    messages = stream_table(spark, folder, SENSOR_MESSAGES)
    start_end_to_end(
        messages,
        lambda: read_table(spark, folder, DEVICES),
        warehouse,
        schedule=RUN_ONCE_SCHEDULE,
    ).awaitTermination()
    return warehouse.read(DAILY_STATS).select(*DAY_KEY, *DAILY_METRIC_COLUMNS)


TELEMETRY_END_TO_END_SQL = f"""
    WITH RECURSIVE {END_TO_END_CTES}
    {daily_statistics_sql("stored")}"""


def readings_via_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gateway and reading store as separate jobs connected by a topic and return the stored readings."""
    warehouse = create_warehouse(spark, folder, DEVICES)
    topics = create_topics(spark)
    start_gateway(
        stream_table(spark, folder, SENSOR_MESSAGES),
        topics,
        warehouse,
        schedule=RUN_ONCE_SCHEDULE,
    ).awaitTermination()
    forwarded_messages = messages_from_records(topics.subscribe(spark, READINGS_TOPIC))
    start_reading_store(
        forwarded_messages,
        lambda: warehouse.read(DEVICES),
        warehouse,
        topics,
        RUN_ONCE_SCHEDULE,
    ).awaitTermination()
    return warehouse.read(TRACED_LOGS).drop("metadata", "created_at")


READINGS_VIA_TOPIC_SQL = f"""
    WITH RECURSIVE {END_TO_END_CTES} SELECT message_seq, device_id, reading_ts, {VALUES_SQL} FROM stored"""


def reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages and return each with the first validation rule it fails."""
    warehouse = create_warehouse(spark)
    quarantine_messages(
        warehouse,
        read_table(spark, folder, SENSOR_MESSAGES),
        read_table(spark, folder, DEVICES),
    )
    return warehouse.read(QUARANTINE).select("message_seq", "device_id", "reason")


READING_QUARANTINE_SQL = f"""
    WITH {PARSED_MESSAGES_CTE}, {STORAGE_CTES}
    SELECT message_seq, device_id, reason FROM checked WHERE reason IS NOT NULL"""


def device_rate_limit_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the per-device rate limit, counting admitted and rejected messages per sender and one-second window."""
    return gateway.replay_device_rate_limit(read_table(spark, folder, SENSOR_MESSAGES))


DEVICE_RATE_LIMIT_REPLAY_SQL = f"""
    WITH RECURSIVE {PARSED_MESSAGES_CTE}, {GATEWAY_CTES}
    SELECT sender, window_start, count(*) FILTER (place <= 10) AS admitted, count(*) FILTER (place > 10) AS refused,
           max(message_seq) FILTER (place = 11) AS first_refused_seq
    FROM per_device GROUP BY ALL"""


def global_rate_limit_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the global rate limit, counting admitted and rejected messages per one-second window."""
    return gateway.replay_global_rate_limit(read_table(spark, folder, SENSOR_MESSAGES))


GLOBAL_RATE_LIMIT_REPLAY_SQL = f"""
    WITH RECURSIVE {PARSED_MESSAGES_CTE}, {GATEWAY_CTES}
    SELECT window_start, count(*) FILTER (place <= 1000) AS admitted, count(*) FILTER (place > 1000) AS refused,
           max(message_seq) FILTER (place = 1001) AS first_refused_seq
    FROM overall GROUP BY ALL"""


def ingestion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute received, sent and failed message counts and the success rate, per sender and overall."""
    messages = read_table(spark, folder, SENSOR_MESSAGES)
    return gateway.ingestion_metrics(messages, read_table(spark, folder, SEND_ATTEMPTS))


INGESTION_METRICS_SQL = f"""
    WITH RECURSIVE {PARSED_MESSAGES_CTE}, {GATEWAY_CTES},
    first_tries AS (
        SELECT message_seq, first(succeeded ORDER BY attempted_at, attempt_id) AS went_out
        FROM send_attempts GROUP BY ALL)
    SELECT grouping(o.sender) = 1 AS is_total, coalesce(o.sender, 'all') AS sender, count(*) AS received,
           count(*) FILTER (outcome = 'forwarded' AND went_out IS NOT FALSE) AS sent,
           count(*) FILTER (outcome = 'forwarded' AND NOT went_out) AS failed,
           100 * sent / greatest(received, 1) AS success_rate
    FROM outcomes o LEFT JOIN first_tries USING (message_seq)
    WHERE o.sender IS NOT NULL GROUP BY ROLLUP (o.sender)"""


def retry_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the retry and dead-letter queues and return the state of each message that failed at least once."""
    messages = read_table(spark, folder, SENSOR_MESSAGES)
    attempts = read_table(spark, folder, SEND_ATTEMPTS)
    return rebuild_retry_queue(create_warehouse(spark), messages, attempts).drop(
        "arrival_ts", "payload"
    )


RETRY_DEAD_LETTER_SQL = """
    WITH counted AS (
        SELECT *, row_number() OVER tries - 1 AS retry FROM (SELECT DISTINCT * FROM send_attempts)
        WINDOW tries AS (PARTITION BY message_seq ORDER BY attempted_at, attempt_id)
        QUALIFY retry <= 3 AND sum(succeeded::INT) OVER tries = succeeded::INT)
    SELECT message_seq, topic,
           CASE WHEN bool_or(succeeded) THEN 'delivered' WHEN max(retry) = 3 THEN 'dead' ELSE 'pending'
           END AS queue_state,
           (max(retry) FILTER (NOT succeeded))::INT AS attempts,
           first(error_text ORDER BY retry) AS first_error,
           last(error_text ORDER BY retry) FILTER (retry > 0 AND NOT succeeded) AS last_error,
           CASE WHEN queue_state = 'pending' THEN max(attempted_at) + to_seconds(5 * attempts) END AS next_attempt_at
    FROM counted JOIN sensor_messages USING (message_seq)
    GROUP BY message_seq, topic HAVING NOT bool_and(succeeded)"""


def recent_processing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gateway processing times of the latest 1,000 messages."""
    return latency.recent_processing_times(read_table(spark, folder, SENSOR_MESSAGES))


RECENT_PROCESSING_TIMES_SQL = """
    SELECT (row_number() OVER (ORDER BY arrival_ts DESC, message_seq DESC))::INT AS recency,
           message_seq, arrival_ts, processing_ms
    FROM sensor_messages WHERE processing_ms IS NOT NULL QUALIFY recency <= 1000"""


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate median and tail percentiles of gateway processing time per hour."""
    return latency.compute_hourly_percentiles(
        read_table(spark, folder, SENSOR_MESSAGES)
    )
