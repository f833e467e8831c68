"""Command-line interface: ``python -m sensorloom JOB --warehouse PATH [options]``.

Each job is a function in this module whose keyword arguments become its CLI options. Reports are printed as JSON,
and DataFrames as JSON Lines.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from sensorloom import tables
from sensorloom.clock import fixed_clock, utc_now
from sensorloom.operators import devices, profile
from sensorloom.operators.envelopes import open_envelopes
from sensorloom.operators.events import EVENT_TOPICS
from sensorloom.operators.gateway import GatewayRules
from sensorloom.operators.live_feed import (
    BUFFER_SIZE,
    LIVE_CHANNEL,
    readings_from_frames,
)
from sensorloom.operators.outbox import RETRY_LIMIT
from sensorloom.operators.readings import messages_from_records
from sensorloom.operators.retries import RetryPolicy
from sensorloom.plans import (
    adhoc_sql,
    alerts,
    answers,
    chat,
    daily_rollup,
    events,
    messages,
    outbox,
    read_model_sync,
    readings,
)
from sensorloom.plans import registry as registry_jobs
from sensorloom.queries.catalog import get_all_queries
from sensorloom.session import build_session
from sensorloom.sources.bulk_files import read_bulk_folder, list_unsupported_files
from sensorloom.sources.database import Database
from sensorloom.sources.folders import Folder
from sensorloom.sources.parquet import ParquetSource, table_path
from sensorloom.sources.topics import READINGS_TOPIC, is_topics_address, open_topics
from sensorloom.sources.uploads import Uploads
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming import (
    chains,
    chat_sessions,
    ingest,
    live_feed,
    read_models,
    reading_stats,
    uploads,
)
from sensorloom.streaming.runner import BATCH_COUNTER, Schedule
from sensorloom.tables import Table

log = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {}

_TABLES = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_RULES = GatewayRules()
_RETRIES = RetryPolicy()
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Maps each table that can be streamed from Kafka to its topic names and record decoder.
_KAFKA_SOURCES = {
    tables.SENSOR_MESSAGES: ([READINGS_TOPIC], messages_from_records),
    tables.SENSOR_LOGS: ([LIVE_CHANNEL], readings_from_frames),
    tables.DOMAIN_EVENTS: (EVENT_TOPICS, open_envelopes),
}


@dataclass(frozen=True)
class Run:
    """Context passed to every job. ``batch_size`` limits the number of files or Kafka records per micro-batch."""

    spark: SparkSession
    warehouse: Warehouse
    schedule: Schedule
    batch_size: int | None

    @property
    def now(self) -> datetime:
        return self.schedule.clock()

    def read(self, table: Table, path: str | None = None) -> DataFrame:
        """Read ``table`` from the Parquet files at ``path``, or from the warehouse if no path is given."""
        return (
            ParquetSource(path).read(self.spark, table)
            if path
            else self.warehouse.read(table)
        )

    def uploads(self, folder: str) -> Uploads:
        return Uploads(folder, self.batch_size) if self.batch_size else Uploads(folder)

    def stream(self, table: Table, source: str | None) -> DataFrame:
        """Stream ``table`` from a Parquet folder or its topics, or from the warehouse if ``source`` is None."""
        if source is None:
            return self.warehouse.stream(table)
        if not is_topics_address(source):
            if not Folder(self.spark, source).exists():
                log.warning("Nothing has landed at %s yet.", source)
            return ParquetSource(source, self.batch_size).stream(self.spark, table)
        topic_names, decode = _KAFKA_SOURCES[table]
        return decode(
            open_topics(source, self.batch_size).subscribe(self.spark, *topic_names)
        )

    def finish(
        self, stream: StreamingQuery, job_name: str = BATCH_COUNTER
    ) -> dict[str, int]:
        """Wait for ``stream`` to terminate and return the progress counters for ``job_name``."""
        stream.awaitTermination()
        return self.warehouse.progress(job_name)


def job(function: Callable) -> Callable:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def adopt(run: Run, folder: str):
    """Initialize the warehouse from a folder of <table>.parquet files, without copying them."""
    paths = {table: table_path(folder, table) for table in _TABLES.values()}
    existing_paths = {
        table: path for table, path in paths.items() if Folder(run.spark, path).exists()
    }
    run.warehouse.adopt(existing_paths)
    return sorted(table.name for table in existing_paths)


@job
def gateway(
    run: Run,
    source: str,
    target: str,
    topic_filter: str = _RULES.topic_filter,
    device_limit: int = _RULES.device_limit,
    global_limit: int = _RULES.global_limit,
):
    """Decode and rate-limit raw messages, and forward the accepted ones. A limit of 0 means unlimited."""
    rules = GatewayRules(topic_filter, device_limit or None, global_limit or None)
    messages_df = run.stream(tables.SENSOR_MESSAGES, source)
    stream = ingest.start_gateway(
        messages_df, open_topics(target), run.warehouse, rules, run.schedule
    )
    return run.finish(stream, ingest.GATEWAY_JOB)


@job
def store_readings(run: Run, source: str, feed: str, registry: str | None = None):
    """Validate and store readings, emitting an outbox event and a live feed frame for each."""
    messages_df = run.stream(tables.SENSOR_MESSAGES, source)
    stream = ingest.start_reading_store(
        messages_df,
        lambda: run.read(tables.DEVICES, registry),
        run.warehouse,
        open_topics(feed),
        run.schedule,
    )
    return run.finish(stream, ingest.READING_STORE_JOB)


@job
def end_to_end(
    run: Run,
    source: str,
    registry: str | None = None,
    feed: str | None = None,
    topic_filter: str = _RULES.topic_filter,
    device_limit: int = _RULES.device_limit,
    global_limit: int = _RULES.global_limit,
):
    """Run raw messages through the full pipeline: gateway, storage, daily statistics and live feed."""
    messages_df = run.stream(tables.SENSOR_MESSAGES, source)
    rules = GatewayRules(topic_filter, device_limit or None, global_limit or None)
    feed_topics = open_topics(feed) if feed else None
    stream = ingest.start_end_to_end(
        messages_df,
        lambda: run.read(tables.DEVICES, registry),
        run.warehouse,
        rules,
        run.schedule,
        feed_topics,
    )
    return run.finish(stream, ingest.END_TO_END_JOB)


@job
def monitor(run: Run, source: str, rules: str, feed: str, registry: str | None = None):
    """Ingest available messages, then update alerts, device state and sliding-window statistics from the live feed."""
    messages_df = run.stream(tables.SENSOR_MESSAGES, source)
    rules_df = run.spark.read.parquet(rules)
    feed_topics = open_topics(feed, run.batch_size)
    clock = run.schedule.clock
    return chains.monitor_fleet(
        messages_df,
        lambda: run.read(tables.DEVICES, registry),
        rules_df,
        run.warehouse,
        feed_topics,
        clock,
    )


@job
def serve_read_side(run: Run, source: str, topics: str, models: str):
    """Run an initial sync of the read models, then update them from raw messages via the outbox, relay and consumer."""
    messages_df = run.stream(tables.SENSOR_MESSAGES, source)
    event_bus = open_topics(topics, run.batch_size)
    return chains.serve_read_side(
        messages_df,
        run.warehouse,
        event_bus,
        Warehouse(run.spark, models),
        run.schedule.clock,
    )


@job
def load_csv(run: Run, folder: str, target: str):
    """Publish readings from a folder of CSV files to the readings topic."""
    stream = uploads.start_csv_load(
        run.uploads(folder), open_topics(target), run.warehouse, run.schedule
    )
    return run.finish(stream, uploads.CSV_LOAD_JOB)


@job
def publish_bulk(run: Run, folder: str, target: str, time_column: str | None = None):
    """Convert CSV and Parquet files with arbitrary schemas to messages in the gateway's landing folder."""
    stream = uploads.start_bulk_publish(
        run.uploads(folder), target, run.warehouse, time_column, run.schedule
    )
    return run.finish(stream, uploads.BULK_PUBLISH_JOB)


@job
def import_bulk(run: Run, folder: str, time_column: str | None = None):
    """Publish, store and roll up rows from CSV and Parquet files, bypassing the rate limits."""
    return chains.import_bulk(
        run.uploads(folder), run.warehouse, time_column, run.schedule.clock
    )


@job
def scan_bulk(run: Run, folder: str, refused: bool = False):
    """Read a folder of CSV and Parquet files as one table, or list its unsupported files."""
    return (
        list_unsupported_files(run.spark, folder)
        if refused
        else read_bulk_folder(run.spark, folder)
    )


@job
def quarantine(run: Run, source: str | None = None):
    """Quarantine raw messages that cannot be stored as readings."""
    messages_df = run.read(tables.SENSOR_MESSAGES, source)
    return messages.quarantine_messages(
        run.warehouse, messages_df, run.read(tables.DEVICES)
    )


@job
def retry_queue(run: Run, source: str | None = None, attempts: str | None = None):
    """Rebuild the retry queue and the dead-letter queue."""
    messages_df = run.read(tables.SENSOR_MESSAGES, source)
    attempts_df = run.read(tables.SEND_ATTEMPTS, attempts)
    return (
        messages.rebuild_retry_queue(run.warehouse, messages_df, attempts_df)
        .groupBy("queue_state")
        .count()
    )


@job
def resend(
    run: Run,
    target: str,
    max_retries: int = _RETRIES.max_retries,
    backoff: float = _RETRIES.backoff.total_seconds(),
):
    """Resend queued messages that are due for a retry. The backoff is in seconds."""
    policy = RetryPolicy(max_retries, timedelta(seconds=backoff))
    return messages.resend_due_messages(
        run.warehouse, open_topics(target), run.now, policy
    )


@job
def rollup(
    run: Run,
    day: date | None = None,
    until: date | None = None,
    today: bool = False,
    last_days: int | None = None,
    missing: bool = False,
):
    """Roll up yesterday (the default), today, a single day, a date range, the last N days or the missing dates."""
    if sum([day is not None, today, last_days is not None, missing]) > 1 or (
        until and not day
    ):
        raise SystemExit(
            "Choose one of --day (with or without --until), --today, --last-days and --missing."
        )
    now = run.now
    if missing:
        dates = daily_rollup.backfill(run.warehouse, now).dates
    elif last_days is not None:
        dates = daily_rollup.roll_up_last_days(run.warehouse, now, last_days)
    elif until:
        dates = daily_rollup.roll_up_range(run.warehouse, day, until, now)
    else:
        dates = daily_rollup.roll_up_day(
            run.warehouse, now, now.date() if today else day
        )
    return {"date_count": len(dates), "dates": dates}


@job
def follow_daily_stats(run: Run, source: str | None = None):
    """Update the daily statistics from the stream of stored readings."""
    logs_df = run.stream(tables.SENSOR_LOGS, source)
    return run.finish(
        reading_stats.start_daily_stats(logs_df, run.warehouse, run.schedule)
    )


@job
def follow_sliding_stats(run: Run, source: str):
    """Update each device's trailing 24-hour statistics from the stream of stored readings."""
    logs_df = run.stream(tables.SENSOR_LOGS, source)
    return run.finish(
        reading_stats.start_sliding_stats(logs_df, run.warehouse, schedule=run.schedule)
    )


@job
def follow_device_state(run: Run, source: str):
    """Update each device's latest reading and reading count from the stream of stored readings."""
    logs_df = run.stream(tables.SENSOR_LOGS, source)
    return run.finish(
        reading_stats.start_device_state(logs_df, run.warehouse, run.schedule)
    )


@job
def raise_alerts(run: Run, source: str, rules: str):
    """Raise alerts from the stream of stored readings, using a Parquet table of threshold rules."""
    logs_df = run.stream(tables.SENSOR_LOGS, source)
    rules_df = run.spark.read.parquet(rules)
    return run.finish(
        reading_stats.start_threshold_alerts(
            logs_df, rules_df, run.warehouse, run.schedule
        )
    )


@job
def respond_to_alerts(run: Run, actions: str | None = None):
    """Apply acknowledge and resolve actions to the stored alerts."""
    return {
        "changed": alerts.apply_alert_actions(
            run.warehouse, run.read(tables.USER_ACTIONS, actions)
        )
    }


@job
def merge_registry(run: Run, requests: str | None = None):
    """Apply upsert and delete requests to the device registry."""
    return registry_jobs.apply_requests(
        run.warehouse, run.read(tables.DEVICE_REQUESTS, requests)
    )


@job
def remove_devices(run: Run, requests: str | None = None):
    """Delete the devices listed in delete requests, cascading to all their rows."""
    return registry_jobs.remove_devices(
        run.warehouse, run.read(tables.DEVICE_REQUESTS, requests)
    )


@job
def relay(run: Run, target: str, retry_limit: int = RETRY_LIMIT):
    """Publish pending events from the warehouse's outbox."""
    return outbox.relay(run.warehouse, open_topics(target), run.now, retry_limit)


@job
def publish_entities(run: Run, target: str):
    """Publish the stored devices, statistics and alerts as change events."""
    return {
        "sent": outbox.publish_entities(run.warehouse, open_topics(target), run.now)
    }


@job
def backfill_outbox(run: Run):
    """Backfill missing outbox events for stored readings."""
    return {"added": outbox.backfill_log_events(run.warehouse, run.now).count()}


@job
def apply_send_results(
    run: Run, attempts: str | None = None, retry_limit: int = RETRY_LIMIT
):
    """Update the outbox with the results of send attempts."""
    attempts_df = run.read(tables.SEND_ATTEMPTS, attempts)
    return {
        "changed": outbox.apply_send_results(run.warehouse, attempts_df, retry_limit)
    }


@job
def sync_read_models(run: Run):
    """Populate the read models from the stored tables."""
    source_dfs = map(run.read, (tables.DEVICES, tables.SENSOR_LOGS, tables.DAILY_STATS))
    return read_model_sync.initial_sync(run.warehouse, *source_dfs, run.now)


@job
def sync_databases(run: Run, source_url: str, target_url: str, connections: int = 8):
    """Copy devices, readings and statistics from one JDBC database into the read model tables of another."""
    source, target = (
        Database(url, connections=connections) for url in (source_url, target_url)
    )
    return read_model_sync.sync_databases(run.spark, source, target, run.now)


@job
def follow_read_models(run: Run, source: str):
    """Update the read models from the event stream."""
    events_df = run.stream(tables.DOMAIN_EVENTS, source)
    return run.finish(
        read_models.start_read_models(events_df, run.warehouse, schedule=run.schedule)
    )


@job
def dedup_events(run: Run, source: str):
    """Deduplicate the event stream."""
    events_df = run.stream(tables.DOMAIN_EVENTS, source)
    return run.finish(
        read_models.start_event_dedup(events_df, run.warehouse, run.schedule)
    )


@job
def dispatch_events(run: Run, source: str | None = None):
    """Write one typed table per event type."""
    return (
        events.dispatch(run.warehouse, run.read(tables.DOMAIN_EVENTS, source))
        .groupBy("event_type")
        .count()
    )


@job
def replay_device_events(run: Run, source: str | None = None):
    """Rebuild the attributes in the device summary by replaying all device events."""
    return {
        "devices": events.replay_device_events(
            run.warehouse, run.read(tables.DOMAIN_EVENTS, source)
        ).count()
    }


@job
def fan_out(run: Run, source: str, target: str, actions: str | None = None):
    """Fan out live events to the connections subscribed to each device."""
    # Read all pending actions in one batch, so that no event is processed ahead of the actions that precede it.
    actions_df = replace(run, batch_size=None).stream(tables.USER_ACTIONS, actions)
    events_df = run.stream(tables.DOMAIN_EVENTS, source)
    stream = live_feed.start_fanout(
        events_df, actions_df, open_topics(target), run.warehouse, run.schedule
    )
    return run.finish(stream, live_feed.FANOUT_JOB)


@job
def buffer_events(run: Run, source: str, size: int = BUFFER_SIZE):
    """Buffer each device's latest events for clients that connect later."""
    events_df = run.stream(tables.DOMAIN_EVENTS, source)
    return run.finish(
        live_feed.start_event_buffer(events_df, run.warehouse, size, run.schedule)
    )


@job
def follow_chat_sessions(run: Run, source: str):
    """Track assistant sessions from the stream of chat messages."""
    messages_df = run.stream(tables.CHAT_MESSAGES, source)
    return run.finish(
        chat_sessions.start_chat_sessions(
            messages_df, run.warehouse, schedule=run.schedule
        )
    )


@job
def answer_questions(run: Run, model: str | None = None):
    """Answer the stored questions. The model, given as module:function, generates SQL for new ones."""
    generate_sql = pkgutil.resolve_name(model) if model else None
    return answers.answer_questions(
        run.warehouse, run.read(tables.CHAT_MESSAGES), run.now, generate_sql
    )


@job
def clear_histories(run: Run, actions: str | None = None):
    """Delete the chat messages that users asked to clear."""
    return chat.clear_histories(run.warehouse, run.read(tables.USER_ACTIONS, actions))


@job
def log_violations(run: Run):
    """Log SQL policy violations and list the sessions to block."""
    return chat.log_violations(run.warehouse, run.read(tables.CHAT_MESSAGES))


@job
def check_readings(run: Run):
    """Quarantine out-of-range values and duplicate readings."""
    logs_df = run.read(tables.SENSOR_LOGS)
    return {
        "implausible_values": readings.check_ranges(run.warehouse, logs_df).count(),
        "duplicates": readings.drop_duplicates(run.warehouse, logs_df).count(),
    }


@job
def train_warning_model(run: Run, cutoff: datetime, model: str):
    """Train and save the warning model, and report its ROC AUC on readings at or after the cutoff."""
    return {
        "area_under_roc": readings.train_warning_model(
            run.read(tables.SENSOR_LOGS), cutoff, model
        ).area_under_roc
    }


@job
def score_warnings(run: Run, model: str, source: str | None = None):
    """Score readings with a saved warning model."""
    return readings.score_warnings(run.read(tables.SENSOR_LOGS, source), model)


@job
def list_devices(
    run: Run, status: str | None = None, device_type: str | None = None, limit: int = 50
):
    """List registered devices up to a limit, optionally filtered by status and type."""
    return devices.device_list(run.read(tables.DEVICES), status, device_type, limit)


@job
def count_rows(run: Run):
    """Count the rows in the analyst tables and the outbox."""
    return profile.count_table_rows(
        {table.name: run.read(table) for table in tables.STORED_TABLES}
    )


@job
def column_ranges(run: Run, table: str, column: str | None = None):
    """Show the minimum, maximum and non-null count of one column or of all columns."""
    return profile.column_ranges(
        table, run.read(_lookup_choice(_TABLES, table)), [column] if column else None
    )


@job
def sample(run: Run, table: str, size: int = 3, seed: int = 0):
    """Show a random sample of rows from an analyst table."""
    selected_table = _lookup_choice(
        {candidate.name: candidate for candidate in tables.ANALYST_TABLES}, table
    )
    return profile.sample_rows(
        run.read(selected_table), selected_table.columns[0], size, seed
    )


@job
def sql(run: Run, statement: str):
    """Run one SELECT statement over devices, sensor_logs, daily_stats and alerts."""
    adhoc_sql.register_views(run.read)
    try:
        return adhoc_sql.run_select(run.spark, statement).rows
    except adhoc_sql.RefusedStatement as error:
        raise SystemExit(error) from None


@job
def query(run: Run, name: str, folder: str):
    """Run a predefined query over a folder of exported tables."""
    return _lookup_choice(get_all_queries(), name)(run.spark, folder)


@job
def show(run: Run, table: str):
    """Show or export a warehouse table."""
    return run.read(_lookup_choice(_TABLES, table))


@job
def compact(run: Run, table: str):
    """Compact a table's small files and report the folder the old files were moved to."""
    run.warehouse.compact(_lookup_choice(_TABLES, table))
    return {"work_area": run.warehouse.work_area.path}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    function, root, now, interval, output = map(
        options.pop, ("function", "warehouse", "now", "every", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    schedule = Schedule(
        timedelta(seconds=interval) if interval else None,
        fixed_clock(now) if now else utc_now,
    )
    run = Run(spark, Warehouse(spark, root), schedule, options.pop("batch_size"))
    result = function(run, **options)
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif output:
        result.write.parquet(output)
        print(json.dumps({"written_to": output}))
    else:
        for (line,) in result.select(
            to_json(struct("*"), _JSON_OPTIONS)
        ).toLocalIterator():
            print(line)


def _lookup_choice[Choice](choices: dict[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise SystemExit(
            f"Unknown name {name!r}; choose from {', '.join(sorted(choices))}."
        )
    return choices[name]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", default="warehouse", help="root folder of the stored tables"
    )
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="UTC time to use in place of the clock",
    )
    common.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep a stream running at this interval",
    )
    common.add_argument(
        "--output",
        metavar="PATH",
        help="write resulting rows here instead of printing them",
    )
    common.add_argument(
        "--batch-size",
        type=int,
        metavar="N",
        help="the most files or Kafka records per micro-batch",
    )

    parser = argparse.ArgumentParser(
        prog="sensorloom", description="Sensor telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, parents=[common], help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argparse_kwargs(parameter)
            )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type = next(
        hint
        for hint in get_args(parameter.annotation) or [parameter.annotation]
        if hint is not NoneType
    )
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"type": _PARSERS.get(arg_type, arg_type), "required": True}
    return {"type": _PARSERS.get(arg_type, arg_type), "default": parameter.default}
