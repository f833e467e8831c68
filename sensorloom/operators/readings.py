"""Validate JSON messages and normalise them into sensor readings."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from sensorloom.functions.json_objects import (
    MEMBERS_COLUMN,
    JsonMember,
    set_member,
    decode_utf8,
    with_json_members,
)
from sensorloom.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_integer,
)
from sensorloom.functions.times import at, iso_text, parse_iso_time
from sensorloom.operators.ordered import with_global_row_number
from sensorloom.tables import MEASURE_TYPES, MEASURES, READING_VALUES

MAX_DEVICE_ID_LENGTH = 100
MAX_STATUS_LENGTH = 50
DEFAULT_STATUS = "normal"

_MESSAGE_COLUMNS = ("message_seq", "arrival_ts", "topic", "payload")
_FIELD_NAMES = ("device_id", "timestamp", *READING_VALUES, "metadata", "mqtt_topic")


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert forwarded records to messages. The broker topic, if any, is in the payload's ``mqtt_topic`` field."""
    return records.select(
        col("seq").alias("message_seq"),
        col("sent_at").alias("arrival_ts"),
        lit(None).cast("string").alias("topic"),
        col("value").cast("binary").alias("payload"),
    )


def check_readings(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Parse messages into reading columns and set ``reason`` to the first failed validation rule, or null.

    Defaults apply only to missing fields, not to explicit nulls. An unparseable measure becomes null and
    the reading is kept, while a measure that overflows its column type causes the reading to be rejected.
    """
    parsed = with_json_members(
        messages.select(*_MESSAGE_COLUMNS), decode_utf8(col("payload")), _FIELD_NAMES
    )
    validated = parsed.withColumns(_build_reading_columns()).select(
        *_MESSAGE_COLUMNS,
        "device_id",
        "reading_ts",
        *READING_VALUES,
        _build_metadata_json().alias("metadata"),
        _get_rejection_reason().alias("reason"),
    )
    registered = devices.select("device_id", lit(True).alias("_registered"))
    reason = coalesce("reason", when(col("_registered").isNull(), "unregistered"))
    return (
        validated.join(registered, "device_id", "left")
        .withColumn("reason", reason)
        .drop("_registered")
    )


def to_log_rows(
    validated: DataFrame, last_id: int, row_count: int, now: datetime
) -> DataFrame:
    """Build log table rows, assigning the ``row_count`` messages sequential ids after ``last_id`` in arrival order.

    Rejected messages leave id gaps, so a replay assigns each reading the same id even if the registry has changed.
    """
    order_by = [col("arrival_ts"), col("message_seq")]
    numbered = with_global_row_number(
        validated.drop("topic", "payload"), order_by, "log_id", last_id, row_count
    )
    return numbered.filter(col("reason").isNull()).withColumn("created_at", at(now))


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return rejected messages for the quarantine table, with their original topic and raw payload."""
    return validated.filter(col("reason").isNotNull()).withColumn(
        "stage", lit("storage")
    )


def build_reading_json_fields() -> dict[str, Column]:
    """Return the JSON fields of a stored reading, used in change events and live frames."""
    return {
        "log_id": col("log_id"),
        "device_id": col("device_id"),
        "timestamp": iso_text(col("reading_ts")),
        **{name: col(name) for name in READING_VALUES},
        "created_at": iso_text(col("created_at")),
    }


def _build_reading_columns() -> dict[str, Column]:
    timestamp, signal, status, metadata = map(
        JsonMember, ("timestamp", "signal_strength", "status", "metadata")
    )
    columns = {
        "device_id": JsonMember("device_id").string,
        "reading_ts": when(timestamp.is_absent, col("arrival_ts")).otherwise(
            parse_iso_time(timestamp.text)
        ),
        "signal_strength": when(
            signal.is_string, parse_integer(signal.text, "int")
        ).otherwise(signal.coerced("int")),
        "status": when(status.is_absent, DEFAULT_STATUS).otherwise(status.text),
        "metadata": when(metadata.is_absent, "{}").when(
            metadata.is_object, metadata.text
        ),
    }
    for name, sql_type in MEASURE_TYPES.items():
        field = JsonMember(name)
        parsed_value = parse_decimal(field.text, sql_type)
        columns[name] = when(field.is_string, parsed_value).otherwise(
            field.coerced(sql_type)
        )
    return columns


def _build_metadata_json() -> Column:
    topic = coalesce("topic", JsonMember("mqtt_topic").string)
    metadata = col("metadata")
    return when(topic.isNull(), metadata).otherwise(
        set_member(metadata, "mqtt_topic", topic)
    )


def _has_numeric_overflow(name: str) -> Column:
    field = JsonMember(name)
    is_numeric = is_integer_text if name == "signal_strength" else is_decimal_text
    return col(name).isNull() & (field.is_number | is_numeric(field.string))


def _get_rejection_reason() -> Column:
    id_length = length("device_id")
    return (
        when(col(MEMBERS_COLUMN).isNull(), "undecodable")
        .when(
            id_length.isNull() | ~id_length.between(1, MAX_DEVICE_ID_LENGTH),
            "bad_device_id",
        )
        .when(col("metadata").isNull(), "bad_metadata")
        .when(col("reading_ts").isNull(), "bad_timestamp")
        .when(
            reduce(or_, map(_has_numeric_overflow, (*MEASURES, "signal_strength"))),
            "overflow",
        )
        .when(length("status") > MAX_STATUS_LENGTH, "long_status")
    )
