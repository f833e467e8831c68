"""Create alerts from threshold rules and track their acknowledgement and resolution."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from sensorloom.functions.json_objects import to_json_object
from sensorloom.functions.times import at, micros_between
from sensorloom.operators.ordered import compute_exact_medians, with_global_row_number
from sensorloom.operators.skew import broadcast_if_small
from sensorloom.tables import ALERT_RULES, MEASURES

RULE_MEASURES = (*MEASURES, "signal_strength")


def validate_rules(rules: DataFrame) -> DataFrame:
    """Validate a rule table of any size and return a snapshot of it.

    Each rule has a unique ``rule_id`` and the ``alert_type`` and ``severity`` to raise. It fires when its ``measure``
    is strictly ``above`` or ``below`` (``direction``) its ``threshold_value``.
    """
    snapshot = broadcast_if_small(ALERT_RULES.conform(rules))
    valid_rules = snapshot.dropna().filter(
        col("measure").isin(*RULE_MEASURES) & col("direction").isin("above", "below")
    )
    if invalid_rule := snapshot.exceptAll(
        valid_rules.dropDuplicates(["rule_id"])
    ).first():
        raise ValueError(
            f"Incomplete rule, repeated id, or unknown measure or direction: {invalid_rule}"
        )
    return snapshot


def evaluate_rules(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per reading and triggered rule, with its ``value``. ``rules`` comes from ``validate_rules``."""
    measure_cols = [
        col(measure).cast("decimal(12,2)").alias(measure) for measure in RULE_MEASURES
    ]
    measurements = logs.unpivot(
        ["log_id", "device_id", col("reading_ts").alias("alert_ts")],
        measure_cols,
        "measure",
        "value",
    )
    value = col("value")
    threshold = col("threshold_value")
    is_breach = when(col("direction") == "above", value > threshold).otherwise(
        value < threshold
    )
    return measurements.dropna(subset="value").join(rules, "measure").filter(is_breach)


def open_alerts(
    breaches: DataFrame, last_id: int, row_count: int, now: datetime
) -> DataFrame:
    """Create alerts for the ``row_count`` rows from ``evaluate_rules``. IDs follow ``last_id``, by reading then rule."""
    value = col("value")
    threshold = col("threshold_value")
    return with_global_row_number(
        breaches, [col("log_id"), col("rule_id")], "alert_id", last_id, row_count
    ).select(
        "alert_id",
        "device_id",
        "alert_type",
        "severity",
        concat_ws(
            " ",
            "measure",
            value.cast("string"),
            lit("is"),
            "direction",
            threshold.cast("string"),
        ).alias("alert_message"),
        "threshold_value",
        value.try_cast("decimal(10,2)").alias("actual_value"),
        "alert_ts",
        *(lit(False).alias(name) for name in ("acknowledged", "resolved")),
        *(
            lit(None).alias(name)
            for name in ("acknowledged_at", "acknowledged_by", "resolved_at")
        ),
        to_json_object({"log_id": col("log_id"), "rule_id": col("rule_id")}).alias(
            "metadata"
        ),
        at(now).alias("created_at"),
    )


def get_first_responses(actions: DataFrame) -> DataFrame:
    """Return the earliest ``acknowledge`` and ``resolve`` actions for each alert."""
    action_types = ("acknowledge", "resolve")
    responses = actions.filter(
        col("alert_id").isNotNull() & col("action_type").isin(*action_types)
    )
    action = struct("acted_at", "action_id", "user_id")
    first_actions = (
        F.min(when(col("action_type") == action_type, action)).alias(action_type)
        for action_type in action_types
    )
    return responses.groupBy("alert_id").agg(*first_actions)


def get_alert_updates(alerts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the new state of alerts changed by a response, preserving existing acknowledgements and resolutions."""
    should_acknowledge = _is_not_true("acknowledged") & col("acknowledge").isNotNull()
    should_resolve = _is_not_true("resolved") & col("resolve").isNotNull()
    updates = {
        "acknowledged": when(should_acknowledge, True),
        "acknowledged_at": when(should_acknowledge, col("acknowledge.acted_at")),
        "acknowledged_by": when(should_acknowledge, col("acknowledge.user_id")),
        "resolved": when(should_resolve, True),
        "resolved_at": when(should_resolve, col("resolve.acted_at")),
    }
    changed_alerts = alerts.join(responses, "alert_id").filter(
        should_acknowledge | should_resolve
    )
    return changed_alerts.select(
        "alert_id",
        "alert_ts",
        *(update.otherwise(col(name)).alias(name) for name, update in updates.items()),
    )


def build_response_report(alerts: DataFrame, devices: DataFrame) -> DataFrame:
    """Report open alert counts and median times to acknowledge and resolve, by device type and severity."""
    group_cols = ["device_type", "severity"]
    enriched_alerts = alerts.join(
        devices.select("device_id", "device_type"), "device_id"
    )
    counts = enriched_alerts.groupBy(*group_cols).agg(
        count("*").alias("alert_count"),
        count_if(_is_not_true("resolved")).alias("open_count"),
        count_if(_is_not_true("acknowledged")).alias("unacknowledged_count"),
        F.min(when(_is_not_true("resolved"), col("alert_ts"))).alias("oldest_open_at"),
    )

    metric_flags = {"median_ack_s": "acknowledged", "median_resolve_s": "resolved"}
    duration_cols = [
        when(col(flag), micros_between(col("alert_ts"), col(f"{flag}_at"))).alias(name)
        for name, flag in metric_flags.items()
    ]
    durations = enriched_alerts.unpivot(
        group_cols, duration_cols, "step", "wait"
    ).filter(col("wait") >= 0)
    medians = (
        compute_exact_medians(durations, [*group_cols, "step"], "wait")
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(when(col("step") == name, col("median") / 1e6)).alias(name)
                for name in metric_flags
            )
        )
    )
    return counts.join(medians, group_cols, "left")


def _is_not_true(flag_col: str) -> Column:
    return ~col(flag_col).eqNullSafe(True)
