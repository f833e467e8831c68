"""Queries on the device registry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from sensorloom.functions.times import at
from sensorloom.operators.keyed import top_n
from sensorloom.operators.ordered import with_global_row_number
from sensorloom.tables import DEVICE_ATTRIBUTES, DEVICE_LABELS

MAX_LIST_LENGTH = 200


def filter_devices(
    devices: DataFrame, status: str | None = None, device_type: str | None = None
) -> DataFrame:
    """Filter devices by exact status and type. A filter set to ``None`` is skipped."""
    for column, value in (("status", status), ("device_type", device_type)):
        if value is not None:
            devices = devices.filter(col(column) == value)
    return devices


def device_list(
    devices: DataFrame,
    status: str | None = None,
    device_type: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the first ``limit`` matching devices ordered by id, capped at ``MAX_LIST_LENGTH``."""
    matching = filter_devices(devices, status, device_type)
    ranked = top_n(matching, ["device_id"], min(limit, MAX_LIST_LENGTH), "list_no")
    return ranked.select("list_no", "device_id", *DEVICE_ATTRIBUTES)


def summarize_device_types(devices: DataFrame) -> DataFrame:
    """Count total and active devices per type, ranked by descending total."""
    type_counts = devices.groupBy("device_type").agg(
        count("*").alias("device_count"),
        count_if(col("status") == "active").alias("active_count"),
    )
    ranked = with_global_row_number(
        type_counts, [-col("device_count"), col("device_type")], "rank_no"
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def silent_devices(devices: DataFrame, logs: DataFrame, since: datetime) -> DataFrame:
    """Return the devices with no readings stored after ``since``, along with their last-seen time.

    Ingestion time is preferred over event time where available, because a device's clock may be wrong.
    """
    last_seen = logs.groupBy("device_id").agg(
        F.max(coalesce("created_at", "reading_ts")).alias("last_heard_at")
    )
    joined = devices.select("device_id", *DEVICE_LABELS).join(
        last_seen, "device_id", "left"
    )
    return joined.filter(
        col("last_heard_at").isNull() | (col("last_heard_at") <= at(since))
    )
