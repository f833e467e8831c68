"""Fault-tolerant checkpointing and caching of intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources.folders import Folder, escape_glob
from sensorloom.sources.parquet import get_event_codec

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="sensorloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, truncating the lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_as_parquet(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the scratch directory for the duration of the ``with`` block.

    Unlike a checkpoint, the data is compressed.
    """
    spark = rows.sparkSession
    with Folder(spark, get_scratch_dir(spark)).temporary() as temp_dir:
        rows.write.parquet(temp_dir.path, compression=get_event_codec(spark))
        yield spark.read.schema(rows.schema).parquet(escape_glob(temp_dir.path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
