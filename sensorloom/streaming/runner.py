"""Streaming job runner with exactly-once micro-batch semantics."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorloom.clock import Clock, utc_now
from sensorloom.session import completed_settings
from sensorloom.sources.topics import Topics
from sensorloom.sources.warehouse import (
    ConcurrentModificationError,
    Transaction,
    Warehouse,
)
from sensorloom.tables import REFUSED_RECORDS

log = logging.getLogger(__name__)

BATCH_COUNTER = "batches"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Schedule:
    """The trigger interval and clock of a streaming job.

    If ``every`` is set, the job polls for new input at that interval until it is stopped. Otherwise it
    processes all available input and terminates.
    """

    every: timedelta | None = None
    clock: Clock = utc_now


@dataclass(frozen=True)
class MicroBatch:
    """The input rows of one micro-batch and the transaction its results are written to."""

    job: str
    number: int
    rows: DataFrame
    transaction: Transaction
    now: datetime

    @property
    def label(self) -> str:
        """Idempotency key that is stable across retries of the batch, so topics can detect duplicate sends."""
        return self.transaction.warehouse.send_label(self.job, self.number)

    def count(self, increments: Mapping[str, int]) -> None:
        self.transaction.count(self.job, increments)

    def send(self, topics: Topics, records: DataFrame) -> None:
        """Publish ``records`` and append any failed sends to ``refused_records``."""
        if (failed := topics.send(records, self.label)) is not None:
            self.transaction.append(REFUSED_RECORDS, failed)


def start_job(
    job: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[MicroBatch], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch of ``stream``, checkpointing the job's offsets in the warehouse.

    Spark replays the last micro-batch if it stopped before recording the commit in its checkpoint. The batch id is
    committed atomically with the results, so a replay either sees no output from the first attempt or is skipped.
    A batch that conflicts with a concurrent writer, such as a compaction, is retried.
    """

    def run_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            committed_batches = transaction.counter(BATCH_COUNTER, job)
            if batch_id < committed_batches - 1:
                raise RuntimeError(
                    f"The checkpoint of {job} is older than its results in the warehouse."
                )
            if batch_id < committed_batches:
                # Upstream stateful operators only commit their state once the batch has been consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(
                MicroBatch(job, batch_id, batch_df, transaction, schedule.clock())
            )
            transaction.count(BATCH_COUNTER, {job: batch_id + 1 - committed_batches})

    def run_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        for retries_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                run_once(batch_df, batch_id)
                break
            except ConcurrentModificationError:
                if not retries_left:
                    raise
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: batch %d done; so far %s", job, batch_id, warehouse.progress(job)
            )

    checkpoint = warehouse.root / f"_checkpoints/{job}"
    if not checkpoint.exists() and job in warehouse.progress(BATCH_COUNTER):
        raise RuntimeError(
            f"{job} has results in the warehouse, but its checkpoint {checkpoint.path} is gone."
        )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_with_retries)
        .option("checkpointLocation", checkpoint.path)
    )
    if schedule.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{schedule.every // timedelta(milliseconds=1)} milliseconds"
        )
    # A streaming query clones the session on start and fails if its state store config changes afterwards.
    with completed_settings(stream.sparkSession):
        return writer.start()
