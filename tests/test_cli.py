"""End-to-end tests that run and chain jobs through the CLI."""

import json

import pytest

from sensorloom.cli import JOBS, main
from sensorloom.queries.alerts import STANDARD_ALERT_RULES
from sensorloom.queries.ingest import TELEMETRY_END_TO_END_SQL
from sensorloom.sources.parquet import table_path
from sensorloom.tables import (
    ALERTS,
    DAILY_STATS,
    DEVICE_STATE,
    DEVICE_SUMMARY,
    DEVICES,
    SENSOR_LOGS,
)
from tests.support import assert_same_rows, run_duckdb, sorted_tuples


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_job(command: str, *extra_args: str):
        main(
            [
                *command.split(),
                *extra_args,
                "--warehouse",
                warehouse.root.path,
                "--now",
                "2024-01-30T18:00:00",
            ]
        )
        records = [
            json.loads(line) for line in capsys.readouterr().out.split("\n")[:-1]
        ]
        return records[0] if len(records) == 1 else records

    return run_job


def test_messages_flow_through_separate_jobs_into_read_models(
    spark, run, warehouse, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    bus = f"topics:{tmp_path}/bus"
    warehouse.adopt({DEVICES: table_path(data_dir, DEVICES)})
    forwarded_count = run(
        f"gateway --source {data_dir}/sensor_messages.parquet --target {bus}"
    )["forwarded"]
    outcome_counts = run(f"store-readings --source {bus} --feed {bus}")
    assert sum(outcome_counts.values()) == forwarded_count

    run(f"follow-daily-stats --source {bus}")
    assert_same_rows(
        warehouse.read(DAILY_STATS), run_duckdb(data_dir, TELEMETRY_END_TO_END_SQL)
    )
    spark.sql(STANDARD_ALERT_RULES).write.parquet(f"{tmp_path}/rules")
    run(f"raise-alerts --source {bus} --rules {tmp_path}/rules")
    low_battery_count = warehouse.read(SENSOR_LOGS).filter("battery_level < 20").count()
    assert (
        warehouse.read(ALERTS).filter("alert_type = 'low_battery'").count()
        == low_battery_count
        > 0
    )

    run(f"publish-entities --target {bus}")
    assert run(f"relay --target {bus}") == {
        "sent": outcome_counts["stored"],
        "given_up": 0,
    }
    run(f"follow-read-models --source {bus}")
    run(f"follow-device-state --source {bus}")
    columns = ("device_id", "total_logs_count", "last_reading_time")
    devices_with_logs = warehouse.read(DEVICE_SUMMARY).filter("total_logs_count > 0")
    assert sorted_tuples(devices_with_logs, *columns) == sorted_tuples(
        warehouse.read(DEVICE_STATE), *columns
    )


def test_csv_and_bulk_uploads_are_stored_as_readings(
    run, warehouse, data_root, tmp_path
):
    bus = f"topics:{tmp_path}/bus"
    registry_path = table_path(data_root / "sf0.001", DEVICES)
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.csv").write_text(
        "device_id,temperature\n" + "DV-0000001,21.5\n" * 15
    )
    run(f"load-csv --folder {tmp_path}/uploads --target {bus}")
    run(f"publish-bulk --folder {tmp_path}/uploads --target {tmp_path}/landing")
    run(f"gateway --source {tmp_path}/landing --target {bus}")
    assert run(
        f"store-readings --source {bus} --feed {bus} --registry {registry_path}"
    ) == {"stored": 30}
    assert (
        warehouse.read(SENSOR_LOGS)
        .filter("temperature = 21.5")
        .select("log_id")
        .distinct()
        .count()
        == 30
    )


def test_batch_jobs_run_on_adopted_tables(spark, run, data_root, tmp_path):
    assert "sensor_logs" in run(f"adopt --folder {data_root}/sf0.001")
    assert run("rollup")["dates"] == ["2024-01-29"]
    assert run("rollup --today")["dates"] == ["2024-01-30"]
    assert run("rollup --day 2024-01-18 --until 2024-01-20")["date_count"] == 3
    assert "2024-01-24" in run("rollup --missing")["dates"]
    assert run("compact --table daily_stats")["work_area"]
    run(
        f"sql --output {tmp_path}/result --statement",
        "SELECT DISTINCT stat_date FROM daily_stats",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result")
        .filter("stat_date = '2024-01-24'")
        .count()
        == 1
    )
    with pytest.raises(SystemExit):
        run("rollup --today --missing")


@pytest.mark.parametrize(
    "command",
    [
        "apply-send-results",
        "backfill-outbox",
        "buffer-events --source @/domain_events.parquet",
        "check-readings",
        "clear-histories",
        "column-ranges --table alerts --column alert_ts",
        "count-rows",
        "dedup-events --source @/domain_events.parquet",
        "dispatch-events",
        "end-to-end --source @/sensor_messages.parquet",
        "fan-out --source @/domain_events.parquet --target ~/bus",
        "follow-chat-sessions --source @/chat_messages.parquet",
        "follow-sliding-stats --source @/sensor_logs.parquet",
        "list-devices --status active",
        "log-violations",
        "merge-registry",
        "quarantine",
        "resend --target ~/bus",
        "serve-read-side --source @/sensor_messages.parquet --topics ~/bus --models ~/models --batch-size 100",
        "query --name fleet_overview --folder @",
        "remove-devices",
        "replay-device-events",
        "respond-to-alerts",
        "retry-queue",
        "sample --table devices",
        "show --table alerts",
        "sync-read-models",
    ],
)
def test_each_job_prints_output(run, data_root, tmp_path, command):
    run(f"adopt --folder {data_root}/sf0.001")
    assert run(command.replace("@", f"{data_root}/sf0.001").replace("~", str(tmp_path)))


def test_rows_are_printed_without_truncation(run):
    rows = run(
        "sql --statement",
        "SELECT id, repeat('x', 500) AS text, NULL AS nothing FROM range(300) ORDER BY id",
    )
    assert rows == [
        {"id": row_id, "text": "x" * 500, "nothing": None} for row_id in range(300)
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
