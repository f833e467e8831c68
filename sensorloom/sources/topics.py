"""Topics of keyed JSON records, backed by Kafka or by directories that emulate it.

Records follow the ``TOPIC_RECORDS`` schema. ``seq`` orders the records within a key.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    raise_error,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from sensorloom.functions.times import from_epoch_micros
from sensorloom.sources.folders import Folder, escape_glob
from sensorloom.sources.parquet import ParquetSource, get_event_codec
from sensorloom.tables import TOPIC_RECORDS

READINGS_TOPIC = "iot_logs"

_KAFKA_SCHEME = "kafka://"
_FOLDER_SCHEME = "topics:"
_KAFKA_PARTITIONS = 4096


class Topics(Protocol):
    def send(self, records: DataFrame, label: str) -> DataFrame | None:
        """Publish ``records`` and return the rejected ones with their ``error_text``; ``None`` means no rejections.

        A job that retries a send after a restart passes the same ``label``. An outage raises an exception
        instead of rejecting records.
        """

    def subscribe(self, spark: SparkSession, *topic_names: str) -> DataFrame:
        """Stream the records of the given topics, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files, with one directory per send and topic. Sends are idempotent."""

    root: str
    files_per_batch: int | None = None
    max_record_bytes: int | None = None

    def send(self, records: DataFrame, label: str) -> DataFrame | None:
        # Publish all topics of a send in one rename, so no consumer sees a later event before an earlier one.
        valid_df, rejected_df = _split_oversized_records(records, self.max_record_bytes)
        root = Folder(records.sparkSession, self.root)
        target = root / f"send={label}"
        if not target.exists():
            staging_dir = root.staging()
            routed_df = valid_df.withColumn("to", col("topic")).sortWithinPartitions(
                "to", "seq"
            )
            routed_df.write.partitionBy("to").parquet(
                staging_dir.path, compression=get_event_codec(records.sparkSession)
            )
            staging_dir.publish_as(target)
        return rejected_df

    def subscribe(self, spark: SparkSession, *topic_names: str) -> DataFrame:
        topic_dirs = ",".join(f"to={name}" for name in topic_names)
        source = ParquetSource(
            f"{escape_glob(self.root)}/send=*/{topic_dirs}", self.files_per_batch
        )
        return source.stream(spark, TOPIC_RECORDS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far, across all topics."""
        if not Folder(spark, self.root).exists():
            return TOPIC_RECORDS.empty(spark)
        return ParquetSource(escape_glob(self.root)).read(spark, TOPIC_RECORDS)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector. Retrying a send delivers duplicates.

    One oversized record would fail the whole write, so records above ``max_record_bytes`` are rejected up front.
    """

    bootstrap_servers: str
    records_per_batch: int | None = None
    max_record_bytes: int = 1_000_000
    max_partitions: int = _KAFKA_PARTITIONS

    def send(self, records: DataFrame, label: str) -> DataFrame | None:
        valid_df, rejected_df = _split_oversized_records(records, self.max_record_bytes)
        options = {"kafka.acks": "all", "kafka.compression.type": "gzip"}
        to_kafka_rows(valid_df).write.format("kafka").options(
            **self._servers, **options
        ).save()
        return rejected_df

    def subscribe(self, spark: SparkSession, *topic_names: str) -> DataFrame:
        options = {
            "subscribe": ",".join(topic_names),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if self.records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        kafka_df = (
            spark.readStream.format("kafka").options(**self._servers, **options).load()
        )
        return from_kafka_rows(kafka_df, len(topic_names) > 1, self.max_partitions)

    @property
    def _servers(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers}


def with_send_results(
    df: DataFrame, rejected_df: DataFrame | None, seq_col: str = "seq"
) -> DataFrame:
    """Add ``succeeded`` and ``error_text`` to the source rows of a send, joining rejections on ``seq_col``."""
    if rejected_df is None:
        return df.withColumns(
            {"succeeded": lit(True), "error_text": lit(None).cast("string")}
        )
    failures_df = rejected_df.select(
        col("seq").alias(seq_col), lit(False).alias("succeeded"), "error_text"
    )
    return df.join(failures_df, seq_col, "left").fillna(True, "succeeded")


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Format records for Spark's Kafka sink. Kafka preserves order per producer, so each key is sent by one task."""
    partition_key = coalesce(col("key"), col("seq").cast("string"))
    header = struct(
        lit("seq").alias("key"), col("seq").cast("string").cast("binary").alias("value")
    )
    sorted_df = records.repartition(partition_key).sortWithinPartitions("seq")
    return sorted_df.select("topic", "key", "value", array(header).alias("headers"))


def from_kafka_rows(
    df: DataFrame, across_topics: bool = False, max_partitions: int = _KAFKA_PARTITIONS
) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records.

    Within one topic, ``seq`` is derived from the offset. Offsets are not comparable between topics, so
    ``across_topics`` uses the producer's sequence number from the record headers instead.
    """
    limit_error = raise_error(
        f"A topic has more than {max_partitions} partitions; raise max_partitions."
    )
    partition = when(col("partition") < max_partitions, col("partition")).otherwise(
        limit_error
    )
    offset_seq = col("offset") * max_partitions + partition
    header_seq = get(F.filter("headers", lambda header: header["key"] == "seq"), 0)[
        "value"
    ].cast("string")
    return df.select(
        "topic",
        col("key").cast("string"),
        col("value").cast("string"),
        (
            coalesce(header_seq.try_cast("bigint"), offset_seq)
            if across_topics
            else offset_seq
        ).alias("seq"),
        from_epoch_micros(unix_micros("timestamp")).alias("sent_at"),
    )


def is_topics_address(address: str) -> bool:
    """Return whether ``address`` has a topics scheme, as opposed to being a plain directory path."""
    return address.startswith((_KAFKA_SCHEME, _FOLDER_SCHEME))


def open_topics(address: str, batch_size: int | None = None) -> Topics:
    """Return ``KafkaTopics`` for ``kafka://host:port``, or ``FolderTopics`` for ``topics:PATH`` or a bare path.

    ``batch_size`` limits the number of Kafka records or files in a subscriber's micro-batch.
    """
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(address.removeprefix(_KAFKA_SCHEME), batch_size)
    return FolderTopics(address.removeprefix(_FOLDER_SCHEME), batch_size)


def _split_oversized_records(
    records: DataFrame, max_bytes: int | None
) -> tuple[DataFrame, DataFrame | None]:
    records = TOPIC_RECORDS.conform(records)
    if max_bytes is None:
        return records, None
    within_limit = (
        zeroifnull(octet_length("key")) + zeroifnull(octet_length("value")) <= max_bytes
    )
    error = lit(f"The record is larger than {max_bytes} bytes.")
    return records.filter(within_limit), records.filter(~within_limit).withColumn(
        "error_text", error
    )
