"""Check the physical plan properties that the queries need in order to scale."""

import pytest

from sensorloom.operators.readings import check_readings, rejected_messages
from sensorloom.queries.catalog import get_all_queries
from sensorloom.sources.parquet import read_table
from sensorloom.tables import DEVICES, SENSOR_MESSAGES


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        df = (
            get_all_queries()[query](spark, str(data_root / "sf0.001"))
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_line(plan: str, prefix: str) -> str:
    [line] = (line for line in plan.splitlines() if line.startswith(prefix))
    return line


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("avg_temperature_24h", "GreaterThan(reading_ts"),
        ("readings_today", "GreaterThanOrEqual(reading_ts"),
        ("daily_stats_from_sql", "GreaterThanOrEqual(reading_ts"),
        ("device_readings", "EqualTo(device_id"),
        ("low_battery_devices", "LessThan(battery_level"),
        ("daily_stats_last_7_days", "GreaterThanOrEqual(stat_date"),
        ("outbox_pending_batch", "LessThan(retry_count"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in find_plan_line(plan_of(name), "PushedFilters")


@pytest.mark.parametrize(
    "name",
    ["avg_temperature_24h", "recent_events_per_device", "battery_drain_forecast"],
)
def test_metadata_column_is_pruned(plan_of, name):
    assert "metadata" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    ["devices_with_latest_reading", "recent_events_per_device", "session_history_tail"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert "row_number(), 1" in plan_of(name) and ", Partial" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["fleet_overview", "reading_status_share", "reporting_devices_estimate"]
)
def test_totals_are_computed_without_cross_join(plan_of, name):
    assert "Join" not in plan_of(name) and "Cartesian" not in plan_of(name)


def test_messages_are_parsed_once_without_python_udfs(spark, data_root, plan_of):
    messages_df, devices_df = (
        read_table(spark, data_root / "sf0.001", table)
        for table in (SENSOR_MESSAGES, DEVICES)
    )
    plan = plan_of(
        rejected_messages(check_readings(messages_df, devices_df)).drop("metadata")
    )
    assert plan.count("parseJson") == 1 and "Python" not in plan
