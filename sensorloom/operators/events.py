"""Deduplicate change events and parse them using the schema of their event type."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from sensorloom.functions.json_objects import JsonMember, with_json_members
from sensorloom.functions.times import at, parse_iso_date, parse_iso_time
from sensorloom.operators.envelopes import EVENT_TOPIC_PREFIX, JSON_FIELD_NAMES
from sensorloom.scratch import materialize
from sensorloom.tables import DEVICE_ATTRIBUTES, MEASURES, STATISTICS, TIME, Table

_HEADER = {
    "event_seq": "bigint",
    "event_id": "string",
    "event_type": "string",
    "event_ts": TIME,
}
_MAX_BROADCAST_HASHES = 1_000_000


@dataclass(frozen=True, eq=False)
class EventSpec:
    """Definition of an event type: its target model, payload schema and summary columns."""

    name: str
    target_model: str
    members: dict[str, str]
    detail: str
    entity_id: str | None = None
    temperature: str | None = None

    @property
    def table(self) -> Table:
        return Table(
            self.name.replace(".", "_") + "_events", {**_HEADER, **self.members}
        )

    @property
    def matches(self) -> Column:
        return col("event_type") == self.name


_DEVICE = dict.fromkeys(("device_id", *DEVICE_ATTRIBUTES), "string")

DEVICE_CREATED = EventSpec(
    "device.created", "device_summary", {**_DEVICE, "created_at": TIME}, detail="status"
)
DEVICE_UPDATED = EventSpec("device.updated", "device_summary", _DEVICE, detail="status")
LOG_CREATED = EventSpec(
    "log.created",
    "log_summary",
    {
        "log_id": "bigint",
        "device_id": "string",
        "reading_ts": TIME,
        **dict.fromkeys(MEASURES, "double"),
        "signal_strength": "int",
        "status": "string",
        "created_at": TIME,
    },
    detail="status",
    entity_id="log_id",
    temperature="temperature",
)
STATS_UPDATED = EventSpec(
    "stats.updated",
    "daily_stats_view",
    {
        "stat_id": "bigint",
        "device_id": "string",
        "date_text": "string",
        "stat_date": "date",
        **dict.fromkeys(STATISTICS, "double"),
        "record_count": "int",
    },
    detail="date_text",
    entity_id="stat_id",
    temperature="avg_temperature",
)
ALERT_CREATED = EventSpec(
    "alert.created",
    "alerts",
    {
        "alert_id": "bigint",
        **dict.fromkeys(
            ("device_id", "alert_type", "severity", "alert_message"), "string"
        ),
    },
    detail="severity",
    entity_id="alert_id",
)
EVENT_KINDS = (
    DEVICE_CREATED,
    DEVICE_UPDATED,
    LOG_CREATED,
    STATS_UPDATED,
    ALERT_CREATED,
)
EVENT_TOPICS = tuple(EVENT_TOPIC_PREFIX + spec.name for spec in EVENT_KINDS)


def with_new_id_markers(events: DataFrame) -> DataFrame:
    """Add an ``is_new`` marker row to the stream for each event id, in the micro-batch where it first appears.

    Calling ``dropDuplicates`` on the events directly would keep an arbitrary row of the batch, not the earliest.
    """
    new_ids = events.select("event_id").dropDuplicates().withColumn("is_new", lit(True))
    return events.unionByName(new_ids, allowMissingColumns=True)


def deduplicate_events(marked_events: DataFrame) -> DataFrame:
    """Return the earliest event for each new id in a micro-batch from ``with_new_id_markers``.

    The input is scanned several times. Id hashes identify candidate duplicates, and only those are shuffled
    and compared by id, unless there are too many to broadcast. Hash collisions add work but never drop an event.
    """
    id_hash = xxhash64("event_id")
    # Each new-id marker offsets one event with a sequence number, so a positive sum flags possible duplicates.
    weight = when(col("is_new"), -1).when(col("event_seq").isNotNull(), 1).otherwise(2)
    surplus_by_hash = marked_events.groupBy(id_hash.alias("_hash")).agg(
        F.sum(weight).alias("surplus")
    )
    candidate_hashes = materialize(
        surplus_by_hash.filter(col("surplus") > 0).select("_hash")
    )
    candidate_count = candidate_hashes.count()
    events = marked_events.filter(col("is_new").isNull()).drop("is_new")
    if candidate_count == 0:
        return events
    if candidate_count > _MAX_BROADCAST_HASHES:
        return _get_earliest_new_events(marked_events)
    broadcast_hashes = broadcast(candidate_hashes)
    join_condition = id_hash == col("_hash")
    deduplicated = _get_earliest_new_events(
        marked_events.join(broadcast_hashes, join_condition, "left_semi")
    )
    return events.join(broadcast_hashes, join_condition, "left_anti").unionByName(
        deduplicated
    )


def build_ledger_entries(
    events: DataFrame, now: datetime, elapsed_ms: int
) -> DataFrame:
    """Build ledger rows for a batch of events that took ``elapsed_ms`` to process."""
    return events.withColumns(
        {
            "first_seq": col("event_seq"),
            "processed_at": at(now),
            "processing_time_ms": lit(elapsed_ms),
        }
    )


def parse_events(
    events: DataFrame,
    kinds: Sequence[EventSpec] = EVENT_KINDS,
    keep_others: bool = False,
) -> DataFrame:
    """Parse events of the given ``kinds`` into one typed column per field, parsing each payload once.

    With ``keep_others``, events of other types are kept unparsed. A field is null if it is missing, has the
    wrong JSON type or is not in the event type's schema. Only a missing status gets a default, so
    ``has_status`` distinguishes that case from an explicit null.
    """
    typed_fields = _build_typed_fields(tuple(kinds))
    is_known = col("event_type").isin([spec.name for spec in kinds])
    selected = events if keep_others else events.filter(is_known)
    parsed = with_json_members(
        selected,
        when(is_known, col("event_data")),
        ["status", *map(_get_field_name, typed_fields)],
    )
    return parsed.select(
        *_HEADER,
        *typed_fields.values(),
        (~JsonMember("status").is_absent).alias("has_status"),
    )


def build_event_routes(typed: DataFrame) -> DataFrame:
    """Return one row per parsed event with its target model and summary columns."""

    def resolve_summary_column(attribute: str) -> Column:
        column_by_spec = {spec: getattr(spec, attribute) for spec in EVENT_KINDS}
        return coalesce(
            *(
                when(spec.matches, col(name))
                for spec, name in column_by_spec.items()
                if name
            )
        ).alias(attribute)

    target_model = coalesce(
        *(when(spec.matches, spec.target_model) for spec in EVENT_KINDS)
    )
    return typed.select(
        "event_seq",
        "event_type",
        target_model.alias("target_model"),
        "device_id",
        *map(resolve_summary_column, ("entity_id", "detail", "temperature")),
    )


def count_unhandled_events(events: DataFrame) -> DataFrame:
    """Count the events received for each event type that has no handler."""
    unhandled = events.filter(
        ~col("event_type").isin([spec.name for spec in EVENT_KINDS])
    )
    return unhandled.groupBy("event_type").agg(
        count_distinct("event_seq").alias("event_count")
    )


def _get_earliest_new_events(marked_events: DataFrame) -> DataFrame:
    earliest = min_by(struct(*marked_events.drop("is_new").columns), "event_seq").alias(
        "event"
    )
    earliest_per_id = marked_events.groupBy("event_id").agg(
        earliest, bool_or("is_new").alias("is_new")
    )
    return earliest_per_id.filter("is_new").select("event.*")


@cache
def _build_typed_fields(kinds: tuple[EventSpec, ...]) -> dict[str, Column]:
    """Build the typed field expressions. Cached, as this takes thousands of JVM calls and every micro-batch needs them."""
    column_types = {
        column: sql_type for spec in kinds for column, sql_type in spec.members.items()
    }
    typed_fields = {}
    for column, sql_type in column_types.items():
        event_types = [spec.name for spec in kinds if column in spec.members]
        typed_fields[column] = when(
            col("event_type").isin(event_types), _parse_field(column, sql_type)
        ).alias(column)
    return typed_fields


def _get_field_name(column: str) -> str:
    return "date" if column == "date_text" else JSON_FIELD_NAMES.get(column, column)


def _parse_field(column: str, sql_type: str) -> Column:
    field = JsonMember(_get_field_name(column))
    match sql_type:
        case "bigint" | "int":
            return field.integer.try_cast(sql_type)
        case "double":
            return field.number
        case "date":
            return parse_iso_date(field.string)
        case "timestamp_ntz":
            return parse_iso_time(field.string, allow_date=column != "created_at")
        case _:
            return field.string
