"""Parse the lines of uploaded files into readings and messages."""

from datetime import datetime
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    lit,
    lower,
    pmod,
    replace,
    reverse,
    rtrim,
    size,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from sensorloom.functions.csv_cells import (
    first_cell_named,
    last_cell_named,
    split_cells,
)
from sensorloom.functions.json_objects import json_string, to_json_object
from sensorloom.functions.numbers import parse_double, parse_integer
from sensorloom.functions.text import null_if_empty
from sensorloom.functions.times import at, from_epoch_micros, iso_text
from sensorloom.operators.gateway import SENSOR_TOPIC_PREFIX, UNKNOWN_SENDER
from sensorloom.operators.readings import DEFAULT_STATUS
from sensorloom.tables import MEASURES, READING_VALUES

# Candidate device id columns in priority order, and the number of synthetic ids for files that have none.
ID_COLUMNS = ("device_id", "device", "sensor_id", "id")
SYNTHETIC_DEVICE_COUNT = 10_000

READING_RECORD_SCHEMA = (
    "source_file string, device_id string, timestamp string, temperature double, humidity double, "
    "pressure double, battery_level double, signal_strength bigint, status string, ingested_at timestamp_ntz"
)

_PLAIN_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]{0,18})(?:\.[0-9]{1,19})?\z"


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and empty lines and split the remaining lines into ``cells``."""
    return lines.filter(_is_data_line()).withColumn(
        "cells", split_cells(col("line_text"))
    )


def has_device_id_column() -> Column:
    """Return whether the line's source file has a ``device_id`` column."""
    return array_contains("header", "device_id")


def is_csv_file() -> Column:
    """Return whether the line's source file is ``*.csv`` or a gzipped ``*.csv.gz`` (case-insensitive)."""
    name, path = lower("file_name"), lower("path")
    return name.endswith(".csv") | (name.endswith(".csv.gz") & path.endswith(".gz"))


def refused_files(lines: DataFrame, reason: str) -> DataFrame:
    """Return one row per file in ``lines`` with the rejection ``reason`` and the number of skipped data lines."""
    return lines.groupBy("file_name").agg(
        lit(reason).alias("reason"), count_if(_is_data_line()).alias("line_count")
    )


def parse_csv_readings(df: DataFrame, now: datetime) -> DataFrame:
    """Parse ``split_data_lines`` output into a device ``key``, a JSON ``value`` and a rejection ``reason``, if any.

    Columns are matched by exact name. An empty numeric cell becomes null; an unparseable one rejects the line.
    """
    header, cells = col("header"), col("cells")
    extracted = df.withColumns(
        {
            name: last_cell_named(name, header, cells)
            for name in ("device_id", "timestamp", *READING_VALUES)
        }
    )
    numbers = {name: parse_double(col(name)) for name in MEASURES}
    numbers["signal_strength"] = parse_integer(col("signal_strength"))
    has_invalid_number = reduce(
        or_, ((col(name) != "") & number.isNull() for name, number in numbers.items())
    )

    def get_cell_or_default(name: str, default: Column) -> Column:
        return when(array_contains(header, name), col(name)).otherwise(default)

    record = {
        "source_file": col("file_name"),
        "device_id": col("device_id"),
        "timestamp": get_cell_or_default("timestamp", iso_text(at(now))),
        **numbers,
        "status": get_cell_or_default("status", lit(DEFAULT_STATUS)),
        "ingested_at": iso_text(at(now)),
    }
    return extracted.select(
        "file_name",
        "line_no",
        "line_index",
        "line_text",
        col("device_id").alias("key"),
        to_json_object(record).alias("value"),
        when(has_invalid_number, "unreadable_number").alias("reason"),
    )


def to_header_and_cells(row: Column, schema: StructType) -> list[Column]:
    """Convert a typed row to ``header`` and ``cells`` so that ``infer_sensor_messages`` also handles Parquet files."""
    renamed = row.cast(
        StructType(
            [
                StructField(f"cell{index}", field.dataType)
                for index, field in enumerate(schema)
            ]
        )
    )

    def format_cell(index: int, field: StructField) -> Column:
        cell = renamed[f"cell{index}"]
        match field.dataType:
            case TimestampType():
                return iso_text(from_epoch_micros(unix_micros(cell)), " ")
            case TimestampNTZType():
                return iso_text(cell, " ")
            case _:
                return cell.cast("string")

    cells = starmap(format_cell, enumerate(schema))
    return [
        array(*map(lit, schema.names)).alias("header"),
        array(*cells).alias("cells"),
    ]


def infer_sensor_messages(
    df: DataFrame,
    now: datetime,
    time_column: str | None = None,
    send_empty: bool = False,
) -> DataFrame:
    """Build a sensor message from each row's ``header`` and ``cells``, inferring the id and timestamp columns.

    The timestamp comes from ``time_column`` if the file has it, otherwise from the first column whose name contains
    ``time`` or ``date``. Other cells are serialized as numbers where possible, otherwise as strings. Null cells are
    omitted, as are empty ones unless ``send_empty`` is set (for formats that distinguish empty strings from nulls).
    """
    header, cells = col("header"), col("cells")
    id_name = coalesce(
        *(when(array_contains(header, name), name) for name in ID_COLUMNS)
    )
    time_name = get(F.filter(header, lambda name: lower(name).rlike("time|date")), 0)
    if time_column is not None:
        time_name = when(array_contains(header, time_column), time_column).otherwise(
            time_name
        )

    id_cell = coalesce(
        null_if_empty(first_cell_named(col("_id_name"), header, cells)),
        lit(UNKNOWN_SENDER),
    )
    time_cell = null_if_empty(first_cell_named(col("_time_name"), header, cells))
    inferred = df.withColumns(
        {"_id_name": id_name, "_time_name": time_name}
    ).withColumns(
        {
            "id_cell": when(col("_id_name").isNotNull(), id_cell),
            "time_text": when(col("_time_name").isNotNull(), time_cell).otherwise(
                iso_text(at(now))
            ),
            "_members": zip_with(
                header,
                cells,
                lambda name, cell: _format_json_field(name, cell, send_empty),
            ),
        }
    )

    synthetic_id = concat(
        lit("device_"),
        pmod(xxhash64(cells), lit(SYNTHETIC_DEVICE_COUNT)).cast("string"),
    )
    device_id = coalesce("id_cell", synthetic_id)
    text_cell_count = size(F.filter("_members", lambda field: field.endswith('"')))
    return inferred.withColumns(
        {
            "number_cells": size(array_compact("_members")) - text_cell_count,
            "text_cells": text_cell_count,
            "topic": concat(lit(SENSOR_TOPIC_PREFIX), device_id),
            "payload": _build_payload(
                device_id, col("time_text"), header, col("_members")
            ),
        }
    ).drop("_id_name", "_time_name", "_members", "header", "cells")


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _format_json_field(name: Column, cell: Column, send_empty: bool) -> Column:
    """Format a cell as ``"name":value``, or return null if it is omitted. Plain decimal numbers are kept verbatim."""
    normalised = replace(
        parse_double(cell).cast("string"), lit("Infinity"), lit("1e999")
    )
    number = when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell).otherwise(normalised)
    is_included = (
        (cell.isNotNull() if send_empty else cell != "")
        & (name != "device_id")
        & (name != "timestamp")
    )
    return when(
        is_included,
        concat(json_string(name), lit(":"), coalesce(number, json_string(cell))),
    )


def _build_payload(
    device_id: Column, time_text: Column, header: Column, fields: Column
) -> Column:
    """Build a message's JSON payload, keeping the last occurrence of each duplicate field name."""
    included_names = zip_with(
        header, fields, lambda name, field: when(field.isNotNull(), name)
    )

    def is_last_occurrence(_: Column, index: Column) -> Column:
        return array_position(
            reverse(included_names), get(header, index)
        ) + index == size(fields)

    has_unique_names = size(array_distinct(header)) == size(header)
    deduplicated = when(has_unique_names, fields).otherwise(
        F.filter(fields, is_last_occurrence)
    )
    json_prefix = rtrim(
        to_json_object({"device_id": device_id, "timestamp": time_text}), lit("}")
    )
    return concat(concat_ws(",", json_prefix, deduplicated), lit("}"))
