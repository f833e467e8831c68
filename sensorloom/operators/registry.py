"""Apply upsert and delete requests to the device registry."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, max_by, min_by, struct, when

from sensorloom.functions.json_objects import (
    MEMBERS_COLUMN,
    JsonMember,
    with_json_members,
)
from sensorloom.operators.keyed import upsert
from sensorloom.operators.skew import skew_safe_join
from sensorloom.tables import DEVICE_ATTRIBUTES

DEFAULT_DEVICE_STATUS = "active"

# Maps each registry column to its request body field and the default to use when that field is missing.
_REQUEST_BODY_FIELDS = {
    "device_name": ("device_name", "Unknown"),
    "device_type": ("device_type", "unknown"),
    "device_location": ("location", None),
    "status": ("status", DEFAULT_DEVICE_STATUS),
}

# Maximum length of each registry column, in code points.
_MAX_LENGTHS = {
    "device_id": 100,
    "device_name": 255,
    "device_type": 100,
    "device_location": 255,
    "status": 50,
}


def validate_upserts(requests: DataFrame) -> DataFrame:
    """Parse upsert requests into device attributes and add a rejection ``reason`` (null if valid)."""
    field_names = ["metadata", *(name for name, _ in _REQUEST_BODY_FIELDS.values())]
    parsed = with_json_members(
        requests.filter(col("request_type") == "upsert"),
        col("request_body"),
        field_names,
    )
    fields = {
        column: JsonMember(name) for column, (name, _) in _REQUEST_BODY_FIELDS.items()
    }
    columns = {
        column: fields[column].string_or(default)
        for column, (_, default) in _REQUEST_BODY_FIELDS.items()
    }
    metadata = JsonMember("metadata")
    columns["metadata"] = when(metadata.is_absent, "{}").otherwise(metadata.json)

    has_invalid_type = reduce(
        or_, (~field.is_string & ~field.is_null for field in fields.values())
    )
    exceeds_max_length = reduce(
        or_, (length(column) > limit for column, limit in _MAX_LENGTHS.items())
    )
    reason = (
        when(col(MEMBERS_COLUMN).isNull(), "not_an_object")
        .when(has_invalid_type, "ill_typed_member")
        .when(
            col("device_name").isNull() | col("device_type").isNull(),
            "null_name_or_type",
        )
        .when(exceeds_max_length, "too_long")
    )
    return parsed.withColumns(columns).withColumn("reason", reason).drop(MEMBERS_COLUMN)


def get_latest_deletes(requests: DataFrame) -> DataFrame:
    """Return the id of the latest delete request per device as ``last_delete``."""
    deletes = requests.filter(col("request_type") == "delete")
    return deletes.groupBy("device_id").agg(F.max("request_id").alias("last_delete"))


def find_devices_to_delete(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ids of registered devices that have at least one delete request."""
    return devices.select("device_id").join(
        get_latest_deletes(requests), "device_id", "left_semi"
    )


def merge_registry(
    devices: DataFrame, upserts: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Apply valid ``upserts`` and ``deletes`` to the registry in ``request_id`` order.

    Requests need not be replayed one by one: everything before a device's last delete is discarded. Of the
    remaining upserts, the first sets ``created_at`` for a new row and the last sets the attributes.
    """
    effective_upserts = skew_safe_join(upserts, deletes, ["device_id"]).filter(
        col("last_delete").isNull() | (col("request_id") > col("last_delete"))
    )
    state = struct(
        *DEVICE_ATTRIBUTES, "metadata", col("requested_at").alias("updated_at")
    )
    changes = effective_upserts.groupBy("device_id").agg(
        max_by(state, "request_id").alias("state"),
        min_by("requested_at", "request_id").alias("created_at"),
    )
    retained = devices.join(deletes, "device_id", "left_anti")
    return upsert(
        retained,
        changes.select("device_id", "state.*", "created_at"),
        ["device_id"],
        keep=["created_at"],
    )
