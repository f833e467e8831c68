"""Batch and streaming access to plain Parquet files and directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources.folders import Folder, file_stream_reader
from sensorloom.tables import Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` in a directory of exported tables."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` from a directory of exported tables."""
    return ParquetSource(table_path(folder, table)).read(spark, table)


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file, or a landing directory of Parquet files.

    A stream processes files by modification time, so files must land in arrival order. Rows within
    a micro-batch may be in any order. ``files_per_batch`` limits the micro-batch size while catching
    up on a backlog; without it, a micro-batch includes all pending files.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read all rows. The explicit schema avoids a schema inference pass over the file footers."""
        return spark.read.schema(table.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        """Stream the rows of all existing files, oldest first, and then those of new files."""
        reader = file_stream_reader(spark, self.files_per_batch).schema(table.schema)
        # Use a glob so the path can also be a single file or a directory that does not exist yet.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")


def get_event_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to Zstandard. Event IDs and JSON are much larger with Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_to_landing(df: DataFrame, folder: str, label: str) -> None:
    """Atomically add ``df`` to a landing directory read by streams. The write is idempotent per ``label``."""
    root = Folder(df.sparkSession, folder)
    if not (root / label).exists():
        staging_dir = root.staging()
        df.write.parquet(staging_dir.path)
        staging_dir.publish_as(root / label)
