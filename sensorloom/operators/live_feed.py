"""Track device subscriptions and route live events to subscribed connections."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from sensorloom.functions.json_objects import (
    MEMBERS_COLUMN,
    JsonMember,
    json_struct,
    to_json_object,
    with_json_members,
)
from sensorloom.functions.text import null_if_empty
from sensorloom.functions.times import (
    at,
    epoch_micros,
    iso_text,
    to_micros,
    micros_between,
)
from sensorloom.operators.envelopes import JSON_FIELD_NAMES
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.ordered import with_previous_non_null, with_running_total
from sensorloom.operators.readings import build_reading_json_fields
from sensorloom.operators.skew import skew_safe_join
from sensorloom.scratch import materialize
from sensorloom.tables import EVENT_BUFFER, SENSOR_LOGS

LIVE_CHANNEL = "new_log_event"
DELIVERY_TOPIC = "deliveries"
BUFFER_SIZE = 100

_SUBSCRIPTION_KEY = ["connection_id", "device_id"]
_ACTION_ORDER = ["acted_at", "action_id"]
# Range join bins (cells) are 2**26 microseconds wide (about a minute), or 8, 64, 512 ... times that.
_FINEST_CELL_BITS = 26
_CELL_STEP_BITS = 3


def build_live_frame() -> Column:
    """Serialize a stored reading as the JSON frame sent to subscribers."""
    return to_json_object(
        {
            "type": lit("iot_event"),
            "channel": lit(LIVE_CHANNEL),
            "data": json_struct(build_reading_json_fields()),
        }
    )


def to_frame_records(logs: DataFrame) -> DataFrame:
    """Convert each stored reading to a live feed record keyed by device."""
    return logs.select(
        lit(LIVE_CHANNEL).alias("topic"),
        col("device_id").alias("key"),
        build_live_frame().alias("value"),
        col("log_id").alias("seq"),
        col("created_at").alias("sent_at"),
    )


def readings_from_frames(records: DataFrame) -> DataFrame:
    """Parse live feed records back into stored readings, without their metadata."""
    field_to_column = {
        JSON_FIELD_NAMES.get(column, column): column for column in SENSOR_LOGS.columns
    }
    fields_ddl = ", ".join(
        f"{field}: {SENSOR_LOGS.types[column]}"
        for field, column in field_to_column.items()
    )
    frames = records.select(
        from_json("value", f"data struct<{fields_ddl}>").alias("frame")
    )
    return frames.select("frame.data.*").withColumnsRenamed(field_to_column)


def get_recent_frames(logs: DataFrame, count: int = 10) -> DataFrame:
    """Return each device's ``count`` most recently stored readings, with their frames."""
    recent = top_n_per_key(logs, ["device_id"], [desc("log_id")], count, "recency")
    return recent.select(
        "device_id",
        "recency",
        "log_id",
        "reading_ts",
        "temperature",
        "status",
        build_live_frame().alias("frame"),
    )


def with_event_device_id(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_seq`` and extract ``device_id`` from ``event_data`` (null if missing or empty)."""
    projected = events.select(
        *(name for name in EVENT_BUFFER.columns if name != "device_id")
    )
    parsed = with_json_members(
        projected.dropDuplicates(["event_seq"]), col("event_data"), ["device_id"]
    )
    return parsed.withColumn(
        "device_id", null_if_empty(JsonMember("device_id").string)
    ).drop(MEMBERS_COLUMN)


def update_event_buffer(
    buffer: DataFrame, events: DataFrame, size: int = BUFFER_SIZE
) -> DataFrame:
    """Merge new events into the buffer, keeping the latest ``size`` per device."""
    new_events = events.filter(col("device_id").isNotNull()).join(
        buffer, "event_seq", "left_anti"
    )
    return get_buffered_events(buffer.unionByName(new_events), size)


def get_buffered_events(buffer: DataFrame, count: int = BUFFER_SIZE) -> DataFrame:
    """Return each device's latest ``count`` events, ranked in ``recency`` (1 is the latest)."""
    return top_n_per_key(buffer, ["device_id"], [desc("event_seq")], count, "recency")


def get_connection_states(actions: DataFrame) -> DataFrame:
    """Return ``is_open`` and ``last_disconnect`` for each connection that ever connected or disconnected."""
    state_changes = filter_connection_actions(actions).filter(
        _has_action_type("connect", "disconnect")
    )
    return state_changes.groupBy("connection_id").agg(
        max_by(_has_action_type("connect"), _action_sort_key()).alias("is_open"),
        F.max(when(_has_action_type("disconnect"), _action_sort_key())).alias(
            "last_disconnect"
        ),
    )


def count_open_connections(actions: DataFrame) -> int:
    """Count open connections, with or without subscriptions."""
    return get_connection_states(actions).filter("is_open").count()


def get_active_subscriptions(actions: DataFrame) -> DataFrame:
    """Return the (connection, device) subscriptions still active after all ``actions``, with their start times."""
    valid = filter_connection_actions(actions)
    unsubscribes = (
        valid.filter(_has_action_type("unsubscribe"))
        .groupBy(*_SUBSCRIPTION_KEY)
        .agg(F.max(_action_sort_key()).alias("last_unsubscribe"))
    )
    subscribes = skew_safe_join(
        valid.filter(_has_action_type("subscribe")), unsubscribes, _SUBSCRIPTION_KEY
    )
    subscribes = skew_safe_join(
        subscribes, get_connection_states(actions), ["connection_id"]
    )
    last_removal = greatest("last_unsubscribe", "last_disconnect")
    active = subscribes.filter(
        last_removal.isNull() | (_action_sort_key() > last_removal)
    )
    return active.groupBy(*_SUBSCRIPTION_KEY).agg(
        F.min("acted_at").alias("subscribed_at"),
        coalesce(F.max("is_open"), lit(False)).alias("is_open"),
    )


def with_subscription_intervals(actions: DataFrame) -> DataFrame:
    """Convert actions to ``VIEWER_STINTS`` rows with ``[since, until)`` intervals, open-ended if ``until`` is null.

    Disconnects split a connection's history into sessions (``stint``). A session opens at its first connect.
    A subscription lasts until the next action for the same (connection, device) pair or the end of the
    session. Intervals for the same pair never overlap.
    """
    deduplicated = materialize(filter_connection_actions(actions).distinct())
    ends_session = _has_action_type("disconnect").cast("int")
    counted = with_running_total(
        deduplicated, ["connection_id"], _ACTION_ORDER, ends_session, "stint"
    )
    sessionized = materialize(counted.withColumn("stint", col("stint") - ends_session))
    sessions = sessionized.groupBy("connection_id", "stint").agg(
        F.min(when(_has_action_type("connect"), col("acted_at"))).alias("opened_at"),
        F.max(when(_has_action_type("disconnect"), col("acted_at"))).alias("closed_at"),
    )

    reverse_order = {
        "_time": -epoch_micros(col("acted_at")),
        "_tie": bitwise_not("action_id"),
    }
    requests = sessionized.filter(
        _has_action_type("subscribe", "unsubscribe")
    ).withColumns(reverse_order)
    with_next = with_previous_non_null(
        requests, _SUBSCRIPTION_KEY, list(reverse_order), col("acted_at"), "next_at"
    )
    state_changes = sessionized.filter(_has_action_type("connect", "disconnect"))
    joined = skew_safe_join(
        with_next.unionByName(state_changes, allowMissingColumns=True),
        sessions,
        ["connection_id", "stint"],
    )
    since = when(
        _has_action_type("subscribe") & col("opened_at").isNotNull(),
        greatest("acted_at", "opened_at"),
    )
    intervals = joined.withColumns(
        {"since": since, "until": least("next_at", "closed_at")}
    )
    return intervals.select(*deduplicated.columns, "closed_at", "since", "until")


def merge_subscription_intervals(
    intervals: DataFrame, actions: DataFrame, earliest: datetime
) -> DataFrame:
    """Merge new ``actions`` into the stored intervals. Sessions that closed before ``earliest`` are final."""
    is_final = coalesce(col("closed_at") < at(earliest), lit(False))
    to_recompute = filter_connection_actions(intervals.filter(~is_final)).unionByName(
        filter_connection_actions(actions)
    )
    return with_subscription_intervals(to_recompute).unionByName(
        intervals.filter(is_final)
    )


def deliveries(
    events: DataFrame, intervals: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return one row per event and connection subscribed to its device at the event time.

    All ``events`` must be dated from ``start_time`` to ``end_time`` and be unique by ``event_seq``, as returned by
    ``with_event_device_id``.

    Joining on the device alone would compare every event of a popular device with all of its subscription intervals,
    so this uses a binned range join. Each interval is clipped to the events' period and exploded into a few time bins
    sized to suit its length. Each event probes only its own bin of each size. Event data is joined back afterwards to
    avoid shuffling it once per bin size.
    """
    period = to_micros(end_time - start_time)
    bin_bits = range(
        _FINEST_CELL_BITS,
        max(period.bit_length() - _CELL_STEP_BITS, _FINEST_CELL_BITS) + 1,
        _CELL_STEP_BITS,
    )

    def to_offset(column: str) -> Column:
        return micros_between(at(start_time), col(column))

    def to_bin(offset_micros: Column) -> Column:
        return call_function("shiftright", offset_micros, col("bits"))

    start, end = col("start"), col("end")
    clipped = intervals.filter(col("since").isNotNull()).withColumns(
        {
            "start": greatest(to_offset("since"), lit(0)),
            "end": least(to_offset("until") - 1, lit(period)),
        }
    )
    candidate_bits = (
        when(end - start < 2 ** (bits + _CELL_STEP_BITS), bits) for bits in bin_bits
    )
    sized = clipped.filter(start <= end).withColumn(
        "bits", coalesce(*candidate_bits, lit(bin_bits[-1]))
    )
    interval_bins = sized.select(
        *_SUBSCRIPTION_KEY,
        start,
        end,
        "bits",
        explode(sequence(to_bin(start), to_bin(end))).alias("cell"),
    )
    event_offsets = events.select(
        "event_seq", "device_id", to_offset("event_ts").alias("offset")
    )
    probes = event_offsets.withColumn("bits", explode(lit(list(bin_bits))))
    candidates = probes.withColumn("cell", to_bin(col("offset"))).join(
        interval_bins, ["device_id", "bits", "cell"]
    )
    matches = candidates.filter(col("offset").between(start, end)).select(
        "connection_id", "event_seq"
    )
    enriched = skew_safe_join(
        matches, events.select(*EVENT_BUFFER.columns), ["event_seq"], "inner"
    )
    return enriched.select("connection_id", *EVENT_BUFFER.columns)


def deliveries_to_records(delivered: DataFrame) -> DataFrame:
    """Serialize deliveries as records keyed by connection."""
    fields = {name: col(name) for name in EVENT_BUFFER.columns} | {
        "event_ts": iso_text(col("event_ts"))
    }
    return delivered.select(
        lit(DELIVERY_TOPIC).alias("topic"),
        col("connection_id").alias("key"),
        to_json_object(fields).alias("value"),
        col("event_seq").alias("seq"),
        col("event_ts").alias("sent_at"),
    )


def deliveries_from_records(records: DataFrame) -> DataFrame:
    """Parse records back into deliveries. This is the inverse of ``deliveries_to_records``."""
    event = inline(array(from_json("value", EVENT_BUFFER.schema)))
    return records.select(col("key").alias("connection_id"), event)


def filter_connection_actions(actions: DataFrame) -> DataFrame:
    """Keep connects, disconnects and device subscribes or unsubscribes that have a ``connection_id``."""
    is_relevant = _has_action_type("connect", "disconnect") | (
        _has_action_type("subscribe", "unsubscribe") & col("device_id").isNotNull()
    )
    valid = actions.filter(col("connection_id").isNotNull() & is_relevant)
    return valid.select(*_SUBSCRIPTION_KEY, *_ACTION_ORDER, "action_type")


def _has_action_type(*action_types: str) -> Column:
    return col("action_type").isin(*action_types)


def _action_sort_key() -> Column:
    return struct(*_ACTION_ORDER)
