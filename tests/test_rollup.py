from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from sensorloom.operators.rollup import compute_daily_statistics, audit_statistics_drift
from sensorloom.plans import daily_rollup
from sensorloom.queries.export import NOW
from sensorloom.scratch import materialize
from sensorloom.tables import DAILY_STATS, SENSOR_LOGS
from tests.support import (
    Stopped,
    assert_same_rows,
    dicts,
    frame,
    stop_at_commit,
    append_rows,
    sorted_tuples,
)

EARLIER = datetime(2024, 1, 1)
YESTERDAY = date(2024, 1, 29)


def logs(*readings):
    return [
        {
            "log_id": log_id,
            "device_id": device_id,
            "reading_ts": ts,
            "temperature": temperature,
        }
        for log_id, (device_id, ts, temperature) in enumerate(readings)
    ]


def make_stats_row(stat_id, device_id, stat_date):
    metrics = {"avg_temperature": 9, "avg_humidity": 9, "record_count": 9}
    return {
        "stat_id": stat_id,
        "device_id": device_id,
        "stat_date": stat_date,
        "created_at": EARLIER,
        **metrics,
    }


def test_averages_round_half_away_from_zero_and_nulls_only_affect_record_count(spark):
    midnight = datetime(2024, 1, 30)
    values_by_device = {
        "up": [1.00, 1.01],
        "down": [-1.00, -1.01, None],
        "blank": [None],
    }
    readings = [
        (device_id, midnight, value)
        for device_id, values in values_by_device.items()
        for value in values
    ]
    rows = logs(*readings, ("up", midnight - timedelta(microseconds=1), 5))
    stats_df = compute_daily_statistics(frame(spark, SENSOR_LOGS, rows))
    assert sorted_tuples(
        stats_df, "stat_date", "device_id", "avg_temperature", "record_count"
    ) == [
        (YESTERDAY, "up", Decimal("5.00"), 1),
        (NOW.date(), "blank", None, 1),
        (NOW.date(), "down", Decimal("-1.01"), 3),
        (NOW.date(), "up", Decimal("1.01"), 2),
    ]


def test_nightly_rollup_upserts_previous_day_atomically_and_idempotently(warehouse):
    noon = datetime(2024, 1, 29, 12)
    append_rows(
        warehouse, SENSOR_LOGS, logs(("a", noon, 1), ("a ", noon, 2), ("a", NOW, 3))
    )
    append_rows(
        warehouse,
        DAILY_STATS,
        [
            make_stats_row(1, "a", YESTERDAY),
            make_stats_row(2, "idle", YESTERDAY),
            make_stats_row(10**6, "a", NOW.date()),
        ],
    )
    initial_df = warehouse.read(DAILY_STATS)
    with stop_at_commit(), pytest.raises(Stopped):
        daily_rollup.roll_up_day(warehouse, NOW)
    assert_same_rows(warehouse.read(DAILY_STATS), initial_df)

    assert daily_rollup.roll_up_day(warehouse, NOW) == ["2024-01-29"]
    first_run_df = materialize(warehouse.read(DAILY_STATS))
    *existing_rows, inserted_row = sorted_tuples(
        first_run_df,
        "stat_id",
        "device_id",
        "avg_temperature",
        "avg_humidity",
        "created_at",
        "updated_at",
    )
    assert existing_rows == [
        (1, "a", 1, None, EARLIER, NOW),
        (2, "idle", 9, 9, EARLIER, None),
        (10**6, "a", 9, 9, EARLIER, None),
    ]
    assert inserted_row[1:] == ("a ", 2, None, NOW, NOW)
    daily_rollup.roll_up_day(warehouse, NOW)
    assert_same_rows(warehouse.read(DAILY_STATS), first_run_df)


def test_seven_day_rollup_includes_both_boundary_dates(warehouse):
    append_rows(
        warehouse,
        SENSOR_LOGS,
        logs(*(("a", NOW - timedelta(days=days_ago), 1) for days_ago in range(-1, 10))),
    )
    assert daily_rollup.roll_up_last_days(warehouse, NOW, 7) == [
        f"2024-01-{day}" for day in range(23, 31)
    ]
    audit_df = audit_statistics_drift(
        warehouse.read(SENSOR_LOGS), warehouse.read(DAILY_STATS)
    )
    assert [row["finding"] for row in dicts(audit_df, "stat_date")] == [
        "missing"
    ] * 2 + ["current"] * 8 + ["missing"]
    with pytest.raises(ValueError):
        daily_rollup.roll_up_range(warehouse, NOW.date(), YESTERDAY, NOW)


def test_backfill_skips_dates_with_existing_stats(warehouse):
    timestamps = (datetime(9999, 12, 31, 23), NOW, datetime(1970, 1, 1))
    append_rows(
        warehouse,
        SENSOR_LOGS,
        logs(*((device_id, ts, 1) for device_id in "ab" for ts in timestamps)),
    )
    append_rows(warehouse, DAILY_STATS, [make_stats_row(7, "other", NOW.date())])
    first_run = daily_rollup.backfill(warehouse, NOW)
    assert (first_run.dates, first_run.added.count()) == (
        ["1970-01-01", "9999-12-31"],
        4,
    )
    assert len(set(sorted_tuples(warehouse.read(DAILY_STATS), "stat_id"))) == 5
    second_run = daily_rollup.backfill(warehouse, NOW)
    assert (second_run.dates, second_run.added.count()) == ([], 0)


def test_rollup_sql_function_accepts_any_date(spark):
    daily_rollup.register_sql_function(
        frame(spark, SENSOR_LOGS, logs(("a", NOW, 1), ("b", EARLIER, 2)))
    )
    for argument, expected in (
        ("DATE '2024-01-01'", [("b",)]),
        ("DATE '2000-01-01'", []),
        ("NULL", []),
    ):
        assert (
            sorted_tuples(
                spark.sql(f"SELECT * FROM daily_rollup({argument})"), "device_id"
            )
            == expected
        )
