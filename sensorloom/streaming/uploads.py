"""Streaming jobs that load uploaded files. Each job tracks its processed files, so it can be stopped and restarted."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.times import at
from sensorloom.operators import uploads
from sensorloom.operators.keyed import count_by_label, union_all
from sensorloom.scratch import cached
from sensorloom.sources.bulk_files import (
    PARQUET_SUFFIXES,
    read_with_row_index,
    group_parquet_files_by_schema,
)
from sensorloom.sources.csv_uploads import headed_lines, read_lines
from sensorloom.sources.parquet import write_to_landing
from sensorloom.sources.topics import READINGS_TOPIC, Topics
from sensorloom.sources.uploads import Uploads, get_upload_name
from sensorloom.sources.warehouse import Warehouse
from sensorloom.streaming.runner import MicroBatch, Schedule, start_job
from sensorloom.tables import BULK_MESSAGES, REFUSED_FILES, REFUSED_LINES

CSV_LOAD_JOB = "csv_load"
BULK_PUBLISH_JOB = "bulk_publish"

# Each job uses its own sequence range, far above the broker's, so all sources can share a topic and quarantine table.
_FIRST_LINE_SEQ = 2**51
_FIRST_BULK_SEQ = 2**52


def start_csv_load(
    source: Uploads,
    topics: Topics,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Publish readings from CSV files to the readings topic, keyed by device.

    Lines with an unparseable number go to ``refused_lines``, and files without a ``device_id`` column go to
    ``refused_files``. ``warehouse.progress(CSV_LOAD_JOB)`` reports the counts.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not (paths := _collect_paths(batch)):
            return
        with _read_data_lines(
            paths,
            uploads.has_device_id_column(),
            "no_device_id_column",
            _FIRST_LINE_SEQ,
            batch,
        ) as (rows, seq):
            with cached(uploads.parse_csv_readings(rows, batch.now)) as readings:
                is_valid = col("reason").isNull()
                record_columns = {
                    "topic": lit(READINGS_TOPIC),
                    "seq": seq,
                    "sent_at": at(batch.now),
                }
                batch.send(
                    topics, readings.filter(is_valid).withColumns(record_columns)
                )
                batch.transaction.append(REFUSED_LINES, readings.filter(~is_valid))
                batch.count(
                    count_by_label(
                        readings, when(is_valid, "published").otherwise("failed")
                    )
                )

    return start_job(
        CSV_LOAD_JOB,
        source.stream(warehouse.root / f"_uploads/{CSV_LOAD_JOB}"),
        warehouse,
        process_batch,
        schedule,
    )


def start_bulk_publish(
    source: Uploads,
    landing_dir: str,
    warehouse: Warehouse,
    time_column: str | None = None,
    schedule: Schedule = Schedule(),
    job: str = BULK_PUBLISH_JOB,
) -> StreamingQuery:
    """Convert CSV, gzipped CSV and Parquet files of any schema into messages in the gateway's landing directory.

    Files with an unsupported suffix and corrupt Parquet files go to ``refused_files``. ``warehouse.progress(job)``
    counts the published rows and the lines in rejected files. The gateway does not rate-limit these messages.
    """

    def publish(
        rows: DataFrame, seq: Column, label: str, batch: MicroBatch, is_parquet: bool
    ) -> None:
        messages = uploads.infer_sensor_messages(
            rows, batch.now, time_column, send_empty=is_parquet
        ).withColumns(
            {
                "message_seq": seq,
                "arrival_ts": at(batch.now),
                "source_file": col("file_name"),
            }
        )
        write_to_landing(BULK_MESSAGES.conform(messages), landing_dir, label)

    def process_batch(batch: MicroBatch) -> None:
        paths = _collect_paths(batch)
        parquet_paths = {
            path
            for path in paths
            if get_upload_name(path).lower().rpartition(".")[2] in PARQUET_SUFFIXES
        }
        if text_paths := [path for path in paths if path not in parquet_paths]:
            with _read_data_lines(
                text_paths,
                uploads.is_csv_file(),
                "unsupported_suffix",
                _FIRST_BULK_SEQ,
                batch,
            ) as (rows, seq):
                publish(rows, seq, batch.label, batch, is_parquet=False)
                batch.count({"published": rows.count()})
        if parquet_dfs := list(_read_parquet_rows(sorted(parquet_paths), batch)):
            publish(
                union_all(*parquet_dfs),
                col("seq"),
                f"{batch.label}-tables",
                batch,
                is_parquet=True,
            )

    return start_job(
        job,
        source.stream(warehouse.root / f"_uploads/{job}"),
        warehouse,
        process_batch,
        schedule,
    )


def _collect_paths(batch: MicroBatch) -> list[str]:
    return sorted(path for (path,) in batch.rows.collect())


@contextmanager
def _read_data_lines(
    paths: list[str], is_usable: Column, reason: str, first_seq: int, batch: MicroBatch
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield the data lines of usable files and a sequence number expression. Other files go to ``refused_files``."""
    transaction = batch.transaction
    with headed_lines(read_lines(batch.rows.sparkSession, paths)) as lines_with_header:
        rejected = transaction.append(
            REFUSED_FILES,
            uploads.refused_files(lines_with_header.filter(~is_usable), reason),
        )
        rejected_file_count, failed_line_count = rejected.select(
            count("*"), zeroifnull(F.sum("line_count"))
        ).first()
        seq = col("line_index") + (
            first_seq + transaction.counter(batch.job, "lines_read")
        )
        batch.count(
            {
                "lines_read": lines_with_header.count(),
                "refused_files": rejected_file_count,
                "failed": failed_line_count,
            }
        )
        yield uploads.split_data_lines(lines_with_header.filter(is_usable)), seq


def _read_parquet_rows(paths: list[str], batch: MicroBatch) -> Iterator[DataFrame]:
    """Yield one DataFrame per Parquet schema with each row's cells and ``seq``. Corrupt files go to ``refused_files``."""
    spark = batch.rows.sparkSession
    for schema, files in group_parquet_files_by_schema(spark, paths):
        if schema is None:
            _record_rejected_files(
                {get_upload_name(path): "not_parquet" for path in files}, batch
            )
            continue
        rows, row_count = read_with_row_index(spark, files, schema)
        seq = col("row_index") + (
            _FIRST_BULK_SEQ + batch.transaction.counter(batch.job, "lines_read")
        )
        batch.count({"lines_read": row_count, "published": row_count, "failed": 0})
        yield rows.select(
            "file_name",
            seq.alias("seq"),
            *uploads.to_header_and_cells(col("row"), schema),
        )


def _record_rejected_files(
    reason_by_file: Mapping[str, str], batch: MicroBatch
) -> None:
    arrow_table = pa.table(
        {"file_name": list(reason_by_file), "reason": list(reason_by_file.values())}
    )
    rejected = batch.rows.sparkSession.createDataFrame(arrow_table).withColumn(
        "line_count", lit(None)
    )
    batch.transaction.append(REFUSED_FILES, rejected)
    batch.count({"refused_files": len(reason_by_file)})
