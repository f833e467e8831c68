"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.sources.warehouse import Warehouse
from sensorloom.tables import Table

T0 = datetime(2024, 1, 30, 12)


def timestamp_at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(after: bool = False, skip: int = 0) -> Iterator[None]:
    """Let ``skip`` commits succeed, then raise ``Stopped`` just before the next one (just after it if ``after``)."""
    original_publish = Warehouse._publish
    commit_counter = count()

    def failing_publish(warehouse, manifest):
        if next(commit_counter) < skip:
            return original_publish(warehouse, manifest)
        if after:
            original_publish(warehouse, manifest)
        raise Stopped

    with mock.patch.object(Warehouse, "_publish", failing_publish):
        yield


def append_rows(warehouse: Warehouse, table: Table, rows: Iterable[Mapping]) -> None:
    with warehouse.transaction() as transaction:
        transaction.append(table, frame(warehouse.spark, table, rows))


def make_arrow_table(table: Table | str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts. Omitted columns are null, and decimal columns accept plain numbers."""
    schema = to_arrow_schema(
        StructType.fromDDL(table.schema if isinstance(table, Table) else table)
    )
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    assert {name for row in typed_rows for name in row} <= set(schema.names)
    return pa.Table.from_pylist(typed_rows, schema)


def frame(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows),
        table.schema if isinstance(table, Table) else table,
    )


def write_landing_file(directory: Path, rows: pa.Table) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, directory / "_incoming")
    (directory / "_incoming").rename(
        directory / f"part-{len(list(directory.iterdir())):04d}.parquet"
    )


def dicts(rows: DataFrame, *order: str) -> list[dict]:
    return (rows.orderBy(*order) if order else rows).toArrow().to_pylist()


def sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row.values()) for row in dicts(rows.select(*columns), *columns)]


def run_duckdb(data_dir: Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that types and rows match on the columns of ``expected``, ignoring row order and float rounding."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual = (actual.toArrow() if isinstance(actual, DataFrame) else actual).select(
        expected.column_names
    )
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        rows.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        rows.to_pylist(),
        key=lambda row: [repr(row[field.name]) for field in fields_floats_last],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
