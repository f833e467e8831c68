import pytest

from sensorloom.operators import alerts, fleet, profile
from sensorloom.plans import adhoc_sql
from sensorloom.plans.alerts import apply_alert_actions
from sensorloom.plans.readings import check_ranges, drop_duplicates
from sensorloom.queries.export import NOW
from sensorloom.tables import (
    ALERT_RULES,
    ALERTS,
    DISTINCT_READINGS,
    PLAUSIBLE_READINGS,
    SENSOR_LOGS,
    USER_ACTIONS,
)
from tests.support import T0, frame, timestamp_at, append_rows, sorted_tuples

RULE = {
    "rule_id": 0,
    "alert_type": "weak_signal",
    "severity": "info",
    "measure": "signal_strength",
    "direction": "below",
    "threshold_value": -90,
}


def logs(spark, *rows):
    rows_with_defaults = [
        {"log_id": n, "device_id": "a", "reading_ts": T0, **row}
        for n, row in enumerate(rows)
    ]
    return frame(spark, SENSOR_LOGS, rows_with_defaults)


def test_equal_means_tie_despite_floating_point_error(spark):
    values = {"b": [0.1], "a": [0.1, 0.1, 0.1], "blank": [None]}
    readings = logs(
        spark,
        *(
            {"device_id": key, "temperature": value}
            for key in values
            for value in values[key]
        ),
    )
    assert sorted_tuples(
        fleet.get_top_devices_by_temperature(readings), "rank_no", "device_id"
    ) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    "humidities, expected", [([0.1] * 3, None), ([5], None), ([9, 6, 3], -1.0)]
)
def test_correlation_requires_nonzero_variance(spark, humidities, expected):
    readings = logs(
        spark,
        *({"temperature": n, "humidity": value} for n, value in enumerate(humidities)),
    )
    assert fleet.compute_climate_correlation(readings).first()[
        "correlation"
    ] == pytest.approx(expected)


def test_pagination_has_no_overlaps_or_gaps(spark, hot_keys):
    keys = [-(2**63), -1, 0, 1, 2, 70_000, 2**20, 2**40, 2**40 + 1, 2**63 - 1]
    df = frame(spark, "id bigint", [{"id": key} for key in reversed(keys)])
    pages = (fleet.paginate(df, "id", offset, 4) for offset in (0, 4, 8, 12))
    assert [
        row for page in pages for row in sorted_tuples(page, "row_no", "id")
    ] == list(enumerate(keys, start=1))


def test_profiling_rejects_unsupported_tables_and_columns(spark):
    for table_name, columns in (("outbox_events", None), ("sensor_logs", ["password"])):
        with pytest.raises(ValueError):
            profile.column_ranges(table_name, logs(spark), columns)


def test_range_checks_separate_valid_readings_from_violations(spark, warehouse):
    readings = logs(
        spark,
        {"temperature": -50, "pressure": 1100},
        {"temperature": 100.01, "humidity": -0.01},
        {},
    )
    errors = check_ranges(warehouse, readings)
    assert sorted_tuples(errors, "log_id", "measure_name", "violation") == [
        (1, "humidity", "low"),
        (1, "temperature", "high"),
    ]
    assert sorted_tuples(warehouse.read(PLAUSIBLE_READINGS), "log_id") == [(0,), (2,)]


def test_deduplication_splits_readings_into_distinct_and_duplicate_rows(
    spark, warehouse
):
    readings = logs(
        spark,
        {},
        {"metadata": "{}"},
        {"status": ""},
        {"reading_ts": timestamp_at(1e-6)},
        {"device_id": "A"},
    )
    duplicates = drop_duplicates(warehouse, readings)
    assert sorted_tuples(duplicates, "log_id", "kept_log_id", "same_values") == [
        (1, 0, True),
        (2, 0, False),
    ]
    assert sorted_tuples(warehouse.read(DISTINCT_READINGS), "log_id") == [
        (0,),
        (3,),
        (4,),
    ]


def test_alert_rules_are_data_driven_and_use_strict_inequality(spark):
    rules = alerts.validate_rules(
        frame(
            spark,
            ALERT_RULES,
            [RULE, {**RULE, "rule_id": 1023, "threshold_value": -95}],
        )
    )
    large_id_row = {"log_id": 2**62, "signal_strength": -99}
    readings = logs(
        spark, {"signal_strength": -90}, {"signal_strength": -91}, {}, large_id_row
    )
    alerts_df = alerts.open_alerts(alerts.evaluate_rules(readings, rules), 0, 3, NOW)
    assert sorted_tuples(alerts_df, "actual_value", "threshold_value") == [
        (-99, -95),
        (-99, -90),
        (-91, -90),
    ]
    assert len(set(sorted_tuples(alerts_df.dropna(subset="alert_id"), "alert_id"))) == 3


@pytest.mark.parametrize(
    "flaw",
    [
        {"rule_id": 0},
        {"rule_id": None},
        {"measure": "lux"},
        {"direction": ">"},
        {"threshold_value": None},
    ],
)
def test_invalid_rules_are_rejected(spark, flaw):
    with pytest.raises(ValueError):
        alerts.validate_rules(
            frame(spark, ALERT_RULES, [RULE, {**RULE, "rule_id": 1, **flaw}])
        )


def test_alert_actions_apply_first_response_only_and_are_idempotent(spark, warehouse):
    acked = {"acknowledged": True, "acknowledged_by": "earlier"}
    append_rows(
        warehouse,
        ALERTS,
        [
            {"alert_id": 1, "alert_ts": T0, "acknowledged_by": "stale"},
            {"alert_id": 2, **acked},
        ],
    )
    responses = [
        (1, "acknowledge", None),
        (1, "acknowledge", "late"),
        (2, "acknowledge", "again"),
        (2, "resolve", "x"),
    ]
    actions = [
        {
            "action_id": action_id,
            "acted_at": T0,
            "alert_id": alert_id,
            "action_type": action_type,
            "user_id": user_id,
        }
        for action_id, (alert_id, action_type, user_id) in enumerate(
            [*responses, (3, "resolve", "x")]
        )
    ]
    assert [
        apply_alert_actions(warehouse, frame(spark, USER_ACTIONS, actions))
        for _ in range(2)
    ] == [2, 0]
    assert sorted_tuples(
        warehouse.read(ALERTS),
        "alert_id",
        "acknowledged",
        "acknowledged_by",
        "resolved",
    ) == [
        (1, True, None, None),
        (2, True, "earlier", True),
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT created_at, replace(status, 'drop;', 'reflect(') FROM sensor_logs -- a comment",
        "WITH picked AS (SELECT * FROM sensor_logs) SELECT * FROM picked LEFT JOIN alerts USING (device_id)",
        "select log_id, log_id from sensor_logs ;\n",
        "SELECT * FROM Sensor_Logs; -- done; really",
        "SELECT 'ScriptTransformation', 'größe ' AS höchstwert, log_id AS độ_ẩm FROM sensor_logs",
        "SELECT rank() OVER w FROM sensor_logs WHERE EXISTS (FROM sensor_logs) WINDOW w AS (ORDER BY log_id)",
    ],
)
def test_single_select_statement_is_executed(spark, statement):
    adhoc_sql.register_views(
        lambda table: (
            logs(spark, {}, {}) if table is SENSOR_LOGS else table.empty(spark)
        )
    )
    result = adhoc_sql.run_select(spark, statement)
    assert result.row_count == result.rows.count() == 2 and result.seconds > 0


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "DROP VIEW devices",
        "SELECT 1; DROP VIEW devices",
        "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'anywhere' USING parquet SELECT * FROM t",
        "SET spark.sql.ansi.enabled = false",
        "SELECT (SELECT `Reflect`/**/('java.lang.System', 'gc'))",
        "WITH t AS (SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'gc')) SELECT * FROM t",
        f"SELECT {'1, ' * 200} try_reflect('java.lang.System', 'gc')",
        "SELECT TRANSFORM (1) USING 'true'",
        "SELECT * FROM text.`/some/file`",
        "SELECT * FROM devices WHERE device_id IN (SELECT session_id FROM parquet.`/data/chat_messages.parquet`)",
        "SELECT * FROM devices, LATERAL (SELECT * FROM chat_messages)",
        "SELECT * FROM (WITH payroll AS (SELECT 1) FROM payroll) CROSS JOIN payroll",
        "WITH payroll AS (SELECT * FROM payroll) SELECT * FROM payroll",
        "SELECT * FROM other.devices",
        "SELECT * FROM IDENTIFIER('pay' || 'roll')",
        "SELECT * FROM (VALUES (reflect('java.lang.System', 'gc')))",
        "SELECT rank() OVER w FROM devices WINDOW w AS (ORDER BY (SELECT max(pay) FROM payroll))",
        "SELECT rank() OVER w FROM devices WINDOW w AS (ORDER BY reflect('java.lang.System', 'gc'))",
    ],
)
def test_disallowed_statements_are_rejected_before_execution(spark, statement):
    with pytest.raises(adhoc_sql.RefusedStatement):
        adhoc_sql.select(spark, statement)
