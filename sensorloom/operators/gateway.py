"""Gateway stage: filter raw messages by topic, decode them and apply rate limits."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get_json_object,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from sensorloom.functions.json_objects import (
    MEMBERS_COLUMN,
    JsonMember,
    set_member,
    decode_utf8,
    with_json_members,
)
from sensorloom.functions.text import null_if_empty
from sensorloom.functions.times import epoch_micros
from sensorloom.functions.topic_filter import matches_filter
from sensorloom.operators import rate_limit
from sensorloom.operators.keyed import first_per_key
from sensorloom.operators.skew import (
    broadcast_if_bounded,
    broadcast_if_small,
    get_max_group_rows,
    repartition_if_needed,
)
from sensorloom.scratch import materialize
from sensorloom.tables import OPEN_WINDOWS

SENSOR_TOPIC_PREFIX = "iot/sensors/"
UNKNOWN_SENDER = "unknown"
ALL_SENDERS = "all"


@dataclass(frozen=True)
class GatewayRules:
    """Topic filter and per-window rate limits for the gateway. ``None`` disables a limit."""

    topic_filter: str = SENSOR_TOPIC_PREFIX + "#"
    device_limit: int | None = 10
    global_limit: int | None = 1000
    window: timedelta = timedelta(seconds=1)

    def __post_init__(self) -> None:
        limits = [
            limit
            for limit in (self.device_limit, self.global_limit)
            if limit is not None
        ]
        if min(limits, default=1) < 1 or self.window <= timedelta(0):
            raise ValueError("Limits and the length of a window must be positive.")


@dataclass(frozen=True)
class TrafficStats:
    """Total message count, plus the count and latest arrival time of the messages subject to rate limiting."""

    messages: int
    limitable: int
    latest_micros: int


def decode_messages(messages: DataFrame, topic_filter: str) -> DataFrame:
    """Add ``sender`` and ``record_key``, or set ``outcome`` to ``ignored`` or ``undecodable``.

    Rate limits guard against devices flooding the broker, so messages from bulk files are ``forwarded`` immediately.
    """
    flagged = repartition_if_needed(messages, "message_seq").withColumn(
        "_ours", matches_filter(col("topic"), topic_filter)
    )
    parsed = with_json_members(
        flagged, when(col("_ours"), decode_utf8(col("payload"))), ["device_id"]
    )
    is_decoded = col(MEMBERS_COLUMN).isNotNull()
    device_id = JsonMember("device_id").string
    is_bulk = (
        isnotnull("source_file") if "source_file" in messages.columns else lit(False)
    )
    return parsed.select(
        "message_seq",
        "arrival_ts",
        "topic",
        "payload",
        when(is_decoded, coalesce(device_id, lit(UNKNOWN_SENDER))).alias("sender"),
        when(~col("_ours"), "ignored")
        .when(~is_decoded, "undecodable")
        .when(is_bulk, "forwarded")
        .alias("outcome"),
        null_if_empty(device_id).alias("record_key"),
    )


def arrivals(decoded: DataFrame) -> DataFrame:
    """Return the sender, arrival time and sequence number of each message subject to rate limiting."""
    return decoded.filter(col("outcome").isNull()).select(*rate_limit.ARRIVAL_COLUMNS)


def measure_traffic(decoded: DataFrame) -> TrafficStats:
    arrival_ts = when(col("outcome").isNull(), col("arrival_ts"))
    return TrafficStats(
        *decoded.select(
            count("*"), count(arrival_ts), zeroifnull(epoch_micros(F.max(arrival_ts)))
        ).first()
    )


def find_rate_limited(
    decoded: DataFrame,
    traffic: TrafficStats,
    rules: GatewayRules,
    open_windows: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``message_seq`` and ``limited_by`` of each rejected message, and the state of the open windows.

    Only messages within the per-device limit count towards the global limit. Passing the open window state
    to the next batch gives the same results as processing all messages in a single batch.
    """
    admitted = arrivals(decoded)
    next_state = OPEN_WINDOWS.empty(decoded.sparkSession)
    rate_limited = next_state.select("message_seq", col("scope").alias("limited_by"))
    for scope, limit in (
        ("device", rules.device_limit),
        ("global", rules.global_limit),
    ):
        if limit is not None and traffic.limitable:
            previous_state = (
                open_windows.filter(col("scope") == scope)
                .drop("scope")
                .withColumn("_new", lit(False))
            )
            combined = admitted.withColumn("_new", lit(True)).unionByName(
                previous_state
            )
            decisions = materialize(
                rate_limit.judged(
                    combined, limit, rules.window, traffic.limitable + limit
                )
            )
            rejected = decisions.filter("_new AND NOT admitted")
            rate_limited = rate_limited.union(
                rejected.select("message_seq", lit(f"{scope}_limited"))
            )
            scope_state = rate_limit.get_open_window_state(
                decisions, rules.window, traffic.latest_micros
            )
            next_state = next_state.unionByName(
                scope_state.withColumn("scope", lit(scope))
            )
            admitted = decisions.filter("_new AND admitted").select(
                *rate_limit.ARRIVAL_COLUMNS
            )
        admitted = admitted.withColumn("sender", lit(ALL_SENDERS))
    if traffic.limitable > get_max_group_rows(decoded.sparkSession):
        return broadcast_if_small(rate_limited), next_state
    return broadcast_if_bounded(rate_limited, traffic.limitable), next_state


def with_outcome(decoded: DataFrame, rate_limited: DataFrame) -> DataFrame:
    """Set the final ``outcome`` of every decoded message."""
    joined = decoded.join(rate_limited, "message_seq", "left")
    return joined.withColumn(
        "outcome", coalesce("outcome", "limited_by", lit("forwarded"))
    ).drop("limited_by")


def forwarded(outcomes: DataFrame) -> DataFrame:
    """Return the messages that are forwarded to storage."""
    return outcomes.filter(col("outcome") == "forwarded")


def to_topic_records(forwarded_messages: DataFrame, topic: str) -> DataFrame:
    """Convert forwarded messages to records for ``topic``, storing the source topic in the ``mqtt_topic`` field."""
    return forwarded_messages.select(
        lit(topic).alias("topic"),
        col("record_key").alias("key"),
        set_member(
            col("payload").cast("string"), "mqtt_topic", forwarded_messages["topic"]
        ).alias("value"),
        col("message_seq").alias("seq"),
        col("arrival_ts").alias("sent_at"),
    )


def to_quarantine_rows(outcomes: DataFrame) -> DataFrame:
    """Convert the messages that were not forwarded to quarantine rows."""
    return outcomes.filter(col("outcome") != "forwarded").withColumns(
        {"device_id": col("sender"), "stage": lit("gateway"), "reason": col("outcome")}
    )


def get_message_outcomes(records: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Reconstruct each message's outcome from the forwarded records and the quarantine table."""
    # The record key is null if the device id is empty, missing or not a string.
    has_empty_id = get_json_object("value", "$.device_id") == ""
    forwarded_messages = records.select(
        col("seq").alias("message_seq"),
        coalesce("key", when(has_empty_id, ""), lit(UNKNOWN_SENDER)).alias("sender"),
        lit("forwarded").alias("outcome"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )
    quarantined_messages = quarantine.filter(col("stage") == "gateway").select(
        "message_seq", col("device_id").alias("sender"), col("reason").alias("outcome")
    )
    return forwarded_messages.unionByName(
        quarantined_messages, allowMissingColumns=True
    )


def replay_device_rate_limit(
    messages: DataFrame, rules: GatewayRules = GatewayRules()
) -> DataFrame:
    """Replay the per-device rate limit and return the admitted and rejected counts per window."""
    return rate_limit.summarize_windows(
        _materialize_arrivals(messages, rules), rules.device_limit, rules.window
    )


def replay_global_rate_limit(
    messages: DataFrame, rules: GatewayRules = GatewayRules()
) -> DataFrame:
    """Replay the global rate limit over the messages admitted by the per-device limit."""
    admitted = rate_limit.judged(
        _materialize_arrivals(messages, rules), rules.device_limit, rules.window
    ).filter("admitted")
    global_arrivals = materialize(
        admitted.withColumn("sender", lit(ALL_SENDERS)).select(
            *rate_limit.ARRIVAL_COLUMNS
        )
    )
    return rate_limit.summarize_windows(
        global_arrivals, rules.global_limit, rules.window
    ).drop("sender")


def ingestion_metrics(
    messages: DataFrame, attempts: DataFrame, rules: GatewayRules = GatewayRules()
) -> DataFrame:
    """Count received, sent and failed messages per sender, and add a total row.

    Rate-limited messages count only as received. Any other message counts as failed if its first send attempt failed.
    """
    decoded = decode_messages(messages, rules.topic_filter).filter(
        col("sender").isNotNull()
    )
    received = materialize(decoded.select(*rate_limit.ARRIVAL_COLUMNS, "outcome"))
    rate_limited, _ = find_rate_limited(
        received,
        measure_traffic(received),
        rules,
        OPEN_WINDOWS.empty(messages.sparkSession),
    )
    first_attempts = first_per_key(
        attempts.filter(col("message_seq").isNotNull()),
        ["message_seq"],
        ["attempted_at", "attempt_id"],
    )
    is_admitted = col("limited_by").isNull()
    send_succeeded = coalesce("succeeded", lit(True))
    per_sender = materialize(
        received.join(rate_limited, "message_seq", "left")
        .join(first_attempts.select("message_seq", "succeeded"), "message_seq", "left")
        .groupBy("sender")
        .agg(
            count("*").alias("received"),
            count_if(is_admitted & send_succeeded).alias("sent"),
            count_if(is_admitted & ~send_succeeded).alias("failed"),
        )
    )
    count_cols = ("received", "sent", "failed")
    total = per_sender.select(
        lit(True).alias("is_total"),
        lit(ALL_SENDERS).alias("sender"),
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
    )
    metrics = per_sender.select(
        lit(False).alias("is_total"), "sender", *count_cols
    ).unionByName(total)
    return metrics.withColumn(
        "success_rate", zeroifnull(try_divide(100 * col("sent"), col("received")))
    )


def _materialize_arrivals(messages: DataFrame, rules: GatewayRules) -> DataFrame:
    return materialize(arrivals(decode_messages(messages, rules.topic_filter)))
