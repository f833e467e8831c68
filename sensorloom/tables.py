"""Schemas and storage layouts of the fleet tables.

All timestamps are in UTC and stored without a time zone. JSON is stored as strings.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

TIME = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``dated_by`` partitions the table by the date of that column and ``bucketed_by`` partitions it by hash bucket, so
    that jobs read and rewrite only the partitions they need. ``stray_dates`` indicates that the dates come from device
    clocks and may include outliers; sparse dates then share one partition. ``sorted_by`` sets the sort order within
    each file, which lets scans skip row groups.
    """

    name: str
    types: Mapping[str, str]
    dated_by: str | None = None
    stray_dates: bool = False
    bucketed_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns from ``rows`` in schema order and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"cast({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can prune joins and unions with it."""
        null_exprs = (
            f"cast(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)


MEASURE_TYPES = {
    "temperature": "decimal(5,2)",
    "humidity": "decimal(5,2)",
    "pressure": "decimal(7,2)",
    "battery_level": "decimal(5,2)",
}
MEASURES = tuple(MEASURE_TYPES)
READING_VALUES = (*MEASURES, "signal_strength", "status")

STATISTIC_TYPES = {
    f"{statistic}_{measure}": sql_type
    for measure, sql_type in MEASURE_TYPES.items()
    for statistic in ("avg", "min", "max")
}
STATISTICS = tuple(STATISTIC_TYPES)
VIEW_STATISTICS = tuple(
    name
    for name in STATISTICS
    if name not in ("min_battery_level", "max_battery_level")
)

DEVICE_LABELS = ("device_name", "device_type", "device_location")
DEVICE_ATTRIBUTES = (*DEVICE_LABELS, "status")


def _aggregate_column_types(*measures: str) -> dict[str, str]:
    types = {"record_count": "bigint"}
    for measure in measures:
        types[f"sum_{measure}"] = "decimal(18,2)"
        types[f"count_{measure}"] = "bigint"
        types[f"min_{measure}"] = types[f"max_{measure}"] = MEASURE_TYPES[measure]
    return types


# Device registry and per-device data.

DEVICES = Table(
    "devices",
    {
        "device_id": "string",
        **dict.fromkeys(DEVICE_ATTRIBUTES, "string"),
        "metadata": "string",
        "created_at": TIME,
        "updated_at": TIME,
    },
)
DEVICE_REQUESTS = Table(
    "device_requests",
    {
        "request_id": "bigint",
        "requested_at": TIME,
        "request_type": "string",
        "device_id": "string",
        "request_body": "string",
    },
)
REFUSED_REQUESTS = Table(
    "refused_requests", {**DEVICE_REQUESTS.types, "reason": "string"}
)
HANDLED_REQUESTS = Table("handled_requests", {"request_id": "bigint"})

SENSOR_LOGS = Table(
    "sensor_logs",
    {
        "log_id": "bigint",
        "device_id": "string",
        "reading_ts": TIME,
        **MEASURE_TYPES,
        "signal_strength": "int",
        "status": "string",
        "metadata": "string",
        "created_at": TIME,
    },
    dated_by="reading_ts",
    stray_dates=True,
    sorted_by=("device_id", "reading_ts"),
)
# The same files as SENSOR_LOGS, plus the sequence number of each reading's source message (null for imported readings).
TRACED_LOGS = replace(SENSOR_LOGS, types={**SENSOR_LOGS.types, "message_seq": "bigint"})
DAILY_STATS = Table(
    "daily_stats",
    {
        "stat_id": "bigint",
        "device_id": "string",
        "stat_date": "date",
        **STATISTIC_TYPES,
        "record_count": "int",
        "created_at": TIME,
        "updated_at": TIME,
    },
    dated_by="stat_date",
    stray_dates=True,
    sorted_by=("device_id",),
)
OUTSIDE_READINGS = Table(
    "outside_readings",
    {"log_id": "bigint", "device_id": "string", "reading_ts": TIME, **MEASURE_TYPES},
    dated_by="reading_ts",
    stray_dates=True,
)
SLIDING_TOTALS = Table(
    "sliding_totals",
    {
        "device_id": "string",
        "window_end": TIME,
        **_aggregate_column_types("temperature", "humidity"),
    },
    dated_by="window_end",
    stray_dates=True,
)
DEVICE_STATE = Table(
    "device_state",
    {
        "device_id": "string",
        "last_log_id": "bigint",
        "last_reading_time": TIME,
        **{f"last_{measure}": sql_type for measure, sql_type in MEASURE_TYPES.items()},
        "total_logs_count": "bigint",
    },
    bucketed_by="device_id",
)

ALERTS = Table(
    "alerts",
    {
        "alert_id": "bigint",
        "device_id": "string",
        "alert_type": "string",
        "severity": "string",
        "alert_message": "string",
        "threshold_value": "decimal(10,2)",
        "actual_value": "decimal(10,2)",
        "alert_ts": TIME,
        "acknowledged": "boolean",
        "acknowledged_at": TIME,
        "acknowledged_by": "string",
        "resolved": "boolean",
        "resolved_at": TIME,
        "metadata": "string",
        "created_at": TIME,
    },
    dated_by="alert_ts",
    stray_dates=True,
)
ALERT_RULES = Table(
    "alert_rules",
    {
        "rule_id": "bigint",
        "alert_type": "string",
        "severity": "string",
        "measure": "string",
        "direction": "string",
        "threshold_value": "decimal(10,2)",
    },
)

ANALYST_TABLES = (DEVICES, SENSOR_LOGS, DAILY_STATS, ALERTS)

# Ingestion.

# ``source_file`` is only set for messages generated from bulk files.
SENSOR_MESSAGES = Table(
    "sensor_messages",
    {
        "message_seq": "bigint",
        "arrival_ts": TIME,
        "topic": "string",
        "payload": "binary",
        "processing_ms": "double",
        "source_file": "string",
    },
)
OPEN_WINDOWS = Table(
    "open_windows",
    {
        "scope": "string",
        "sender": "string",
        "arrival_ts": TIME,
        "message_seq": "bigint",
    },
)
QUARANTINE = Table(
    "quarantine",
    {
        "message_seq": "bigint",
        "arrival_ts": TIME,
        "topic": "string",
        "payload": "binary",
        "device_id": "string",
        "stage": "string",
        "reason": "string",
    },
)
UPLOAD_LINES = Table(
    "upload_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)
BULK_MESSAGES = Table(
    "bulk_messages",
    {
        **{
            name: sql_type
            for name, sql_type in SENSOR_MESSAGES.types.items()
            if name != "processing_ms"
        },
        "id_cell": "string",
        "time_text": "string",
        "number_cells": "int",
        "text_cells": "int",
    },
)
REFUSED_LINES = Table("refused_lines", {**UPLOAD_LINES.types, "reason": "string"})
REFUSED_FILES = Table(
    "refused_files", {"file_name": "string", "reason": "string", "line_count": "bigint"}
)

SEND_ATTEMPTS = Table(
    "send_attempts",
    {
        "attempt_id": "bigint",
        "attempted_at": TIME,
        "message_seq": "bigint",
        "event_id": "string",
        "succeeded": "boolean",
        "error_text": "string",
    },
)
HANDLED_ATTEMPTS = Table("handled_attempts", {"attempt_id": "bigint"})
DEAD_LETTERS = Table(
    "dead_letters",
    {
        "message_seq": "bigint",
        "arrival_ts": TIME,
        "topic": "string",
        "payload": "binary",
        "attempts": "int",
        "first_error": "string",
        "last_error": "string",
    },
)
RETRY_QUEUE = Table("retry_queue", {**DEAD_LETTERS.types, "next_attempt_at": TIME})
RESEND_BATCH = Table("resend_batch", RETRY_QUEUE.types)

# Change events and the read models derived from them.

OUTBOX_EVENTS = Table(
    "outbox_events",
    {
        "event_id": "string",
        "event_type": "string",
        "aggregate_type": "string",
        "aggregate_id": "string",
        "payload": "string",
        "metadata": "string",
        "created_at": TIME,
        "published_at": TIME,
        "published": "boolean",
        "retry_count": "int",
        "last_error": "string",
    },
    dated_by="created_at",
)
STORED_TABLES = (*ANALYST_TABLES, OUTBOX_EVENTS)

TOPIC_RECORDS = Table(
    "topic_records",
    {
        "topic": "string",
        "key": "string",
        "value": "string",
        "seq": "bigint",
        "sent_at": TIME,
    },
)
REFUSED_RECORDS = Table(
    "refused_records", {**TOPIC_RECORDS.types, "error_text": "string"}
)
RELAY_BATCH = Table(
    "relay_batch",
    {
        **{
            name: OUTBOX_EVENTS.types[name]
            for name in ("event_id", "created_at", "retry_count", "last_error")
        },
        "from_outbox": "boolean",
        **TOPIC_RECORDS.types,
    },
)
DOMAIN_EVENTS = Table(
    "domain_events",
    {
        "event_seq": "bigint",
        "event_id": "string",
        "event_type": "string",
        "aggregate_type": "string",
        "aggregate_id": "string",
        "event_ts": TIME,
        "service": "string",
        "event_data": "string",
        "metadata": "struct<version: string, correlation_id: string, schema_version: string>",
    },
)
PROCESSED_EVENTS = Table(
    "processed_events",
    {
        "event_id": "string",
        "first_seq": "bigint",
        "event_type": "string",
        "aggregate_id": "string",
        "processed_at": TIME,
        "processing_time_ms": "bigint",
    },
)
EVENT_LEDGER = Table("event_ledger", PROCESSED_EVENTS.types)
FIRST_SEEN_EVENTS = Table("first_seen_events", DOMAIN_EVENTS.types)
IGNORED_EVENT_COUNTS = Table(
    "ignored_event_counts", {"event_type": "string", "event_count": "bigint"}
)

DEVICE_SUMMARY = Table(
    "device_summary",
    {
        "device_id": "string",
        **dict.fromkeys(DEVICE_ATTRIBUTES, "string"),
        "created_at": TIME,
        "updated_at": TIME,
        "update_count": "bigint",
        "last_reading_time": TIME,
        **{f"last_{measure}": "double" for measure in MEASURES},
        "total_logs_count": "bigint",
        "avg_temperature_24h": "double",
        "avg_humidity_24h": "double",
        "min_temperature_24h": "double",
        "max_temperature_24h": "double",
    },
    bucketed_by="device_id",
)
LOG_SUMMARY = Table(
    "log_summary",
    {
        "log_id": "bigint",
        "device_id": "string",
        **dict.fromkeys(DEVICE_LABELS, "string"),
        "reading_ts": TIME,
        **dict.fromkeys(MEASURES, "double"),
        "signal_strength": "int",
        "status": "string",
        "created_at": TIME,
    },
    dated_by="reading_ts",
    stray_dates=True,
    sorted_by=("device_id", "reading_ts"),
)
RECENT_HOURS = Table(
    "recent_hours",
    {
        "device_id": "string",
        "hour_start": TIME,
        **dict.fromkeys(
            ("sum_temperature", "sum_humidity", "min_temperature", "max_temperature"),
            "double",
        ),
        **dict.fromkeys(("count_temperature", "count_humidity"), "bigint"),
    },
    bucketed_by="device_id",
)
DAILY_STATS_VIEW = Table(
    "daily_stats_view",
    {
        "device_id": "string",
        "stat_date": "date",
        "stat_id": "bigint",
        "device_name": "string",
        "device_type": "string",
        **dict.fromkeys(VIEW_STATISTICS, "double"),
        "record_count": "int",
        "created_at": TIME,
        "updated_at": TIME,
    },
    dated_by="stat_date",
    stray_dates=True,
    sorted_by=("device_id",),
)
ALERT_VIEW = Table(
    "alert_view",
    {
        "alert_id": "bigint",
        "event_seq": "bigint",
        **dict.fromkeys(
            ("device_id", "alert_type", "severity", "alert_message"), "string"
        ),
        **dict.fromkeys(("threshold_value", "actual_value"), "decimal(10,2)"),
        "alert_ts": TIME,
        **dict.fromkeys(("acknowledged", "resolved"), "boolean"),
    },
    sorted_by=("alert_id",),
)
SET_ASIDE_EVENTS = Table(
    "set_aside_events",
    {
        "event_seq": "bigint",
        **dict.fromkeys(("event_id", "event_type", "event_data", "reason"), "string"),
    },
)

# Viewers and the live feed.

USER_ACTIONS = Table(
    "user_actions",
    {
        "action_id": "bigint",
        "acted_at": TIME,
        "user_id": "string",
        "action_type": "string",
        "connection_id": "string",
        "device_id": "string",
        "alert_id": "bigint",
        "session_id": "string",
    },
)
QUERY_REQUESTS = Table(
    "query_requests",
    {
        "query_id": "bigint",
        "requested_at": TIME,
        "user_id": "string",
        "sql_text": "string",
    },
)
EVENT_BUFFER = Table(
    "event_buffer",
    {
        "device_id": "string",
        "event_seq": "bigint",
        "event_id": "string",
        "event_type": "string",
        "event_ts": TIME,
        "event_data": "string",
    },
    bucketed_by="device_id",
)
# One row per connection action, with the end of its connection session and, for a subscribe, its subscription interval.
VIEWER_STINTS = Table(
    "viewer_stints",
    {
        **dict.fromkeys(("connection_id", "device_id", "action_type"), "string"),
        "action_id": "bigint",
        **dict.fromkeys(("acted_at", "closed_at", "since", "until"), TIME),
    },
    dated_by="closed_at",
    sorted_by=("closed_at",),
)

# Data assistant.

CHAT_MESSAGES = Table(
    "chat_messages",
    {
        "chat_seq": "bigint",
        "sent_at": TIME,
        "session_id": "string",
        "user_id": "string",
        "speaker": "string",
        "chat_text": "string",
        "sql_text": "string",
        "succeeded": "boolean",
        "latency_s": "double",
    },
    dated_by="sent_at",
)
CHAT_SESSIONS = Table(
    "chat_sessions",
    {
        "session_id": "string",
        "started_at": TIME,
        "first_seq": "bigint",
        "last_activity": TIME,
        "user_id": "string",
        "message_count": "bigint",
    },
    dated_by="last_activity",
)
CLEARED_MESSAGES = Table(
    "cleared_messages", {"session_id": "string", "deleted_count": "bigint"}
)
SECURITY_LOG = Table(
    "security_log",
    {
        "chat_seq": "bigint",
        "sent_at": TIME,
        "session_id": "string",
        "user_id": "string",
        "broken_rule": "string",
        "keyword": "string",
    },
)
ANSWERS = Table(
    "answers",
    {
        "chat_seq": "bigint",
        **dict.fromkeys(
            ("clean_text", "sql_text", "status", "reason", "statement_id"), "string"
        ),
        "row_count": "bigint",
        **dict.fromkeys(("chart_type", "x_axis", "y_axis"), "string"),
    },
)
ANSWER_ROWS = Table("answer_rows", {"statement_id": "string", "row_json": "string"})
ANSWER_RUNS = Table(
    "answer_runs",
    dict.fromkeys(("template", "error", "chart_type", "x_axis", "y_axis"), "string"),
)

# Data quality and charts.

VALIDATION_ERRORS = Table(
    "validation_errors",
    {
        "log_id": "bigint",
        "measure_name": "string",
        "device_id": "string",
        "reading_ts": TIME,
        "measured_value": "decimal(7,2)",
        "violation": "string",
    },
)
PLAUSIBLE_READINGS = Table("plausible_readings", SENSOR_LOGS.types)
DISTINCT_READINGS = Table("distinct_readings", SENSOR_LOGS.types)
CLIMATE_PAIRS = Table(
    "climate_pairs",
    {"log_id": "bigint", "temperature": "decimal(5,2)", "humidity": "decimal(5,2)"},
)
