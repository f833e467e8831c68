"""SparkSession creation and the configuration the jobs are tuned for."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON parsing and writing one file per day are expensive per byte, so small inputs should also use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Push per-key limits ahead of the shuffle even when they exceed 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Event deduplication state never expires, so store it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams checkpoint in every micro-batch to truncate lineage; let Spark delete the files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch uses more generated classes than the default cache size of 100 and would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile methods above this size, so wide projections run faster as several small methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression takes longer than running most small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_STREAM_SETTINGS = {
    **SETTINGS,
    # A micro-batch runs many queries, whose shuffle files would otherwise accumulate until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Prevents one thread from mistaking another thread's temporary settings for user-provided configuration.
_SETTINGS_LOCK = threading.RLock()


def build_session(
    name: str = "sensorloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session configured with ``SETTINGS``. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def completed_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults that are modifiable at runtime and not already set on the session."""
    with _SETTINGS_LOCK:
        modifiable_keys = filter(spark.conf.isModifiable, _STREAM_SETTINGS)
        unset_keys = [
            key for key in modifiable_keys if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STREAM_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
