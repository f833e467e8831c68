"""Tables stored as plain Parquet, ``<table>/part=<day or bucket>/write=<id>``, readable by any Spark job.

Spark's overwrite deletes before it writes, and a write cannot span multiple tables. A job therefore writes to a
staging directory and finishes with a commit marker, which records its counters and the renames that publish new
directories and archive replaced ones. If the job stops before the last rename, the next process to open the
warehouse rolls the commit forward. Nothing is deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from sensorloom.operators.keyed import union_all
from sensorloom.sources.folders import Folder, escape_glob
from sensorloom.sources.layout import (
    DEFAULT_PARTITION,
    PartitionFilter,
    select_partition_days,
    partition_expr,
    count_rows_per_partition,
)
from sensorloom.sources.parquet import ParquetSource, get_event_codec
from sensorloom.tables import Table

_COMMIT_FILE = "commit.json"
_RETAINED_COMMITS = 64


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same data first. Nothing was committed, so the job can be retried."""


class Warehouse:
    """The tables under one root directory. Files that finished jobs leave in ``work_area`` are safe to delete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.work_area = self.root / "_work"

    def read(self, table: Table, partitions: PartitionFilter = None) -> DataFrame:
        """Read ``table``. The result is valid until the next rewrite, and empty if the table was never written.

        ``partitions`` prunes the directories of other days or buckets. It does not filter rows.
        """
        return Transaction(self).read(table, partitions)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing and newly appended rows of ``table``. Rewritten rows would be emitted again."""
        paths = [*Transaction(self)._adopted(table), (self.root / table.name).path]
        return union_all(
            *(
                ParquetSource(path, files_per_batch).stream(self.spark, table)
                for path in paths
            )
        )

    def send_label(self, job: str, send_number: int) -> str:
        """Return an idempotency key for one of ``job``'s sends, unique across jobs and warehouses."""
        return f"{job}-{uuid.uuid5(uuid.NAMESPACE_URL, self.root.path).hex[:12]}-{send_number:012d}"

    def progress(self, job: str) -> dict[str, int]:
        """Return the committed counters of ``job``."""
        prefix, (_, state) = f"{job}.", self._settle()
        return {
            name.removeprefix(prefix): state[name]
            for name in sorted(state)
            if name.startswith(prefix)
        }

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction whose changes are committed together if the block exits without an error."""
        transaction = Transaction(self)
        yield transaction
        transaction._commit()

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Initialize tables from external Parquet files, which are never copied or modified."""
        with self.transaction() as transaction:
            for table, path in paths.items():
                if transaction.has(table):
                    raise ValueError(f"The warehouse already has a table {table.name}.")
                transaction._changed[f"adopted.{table.name}"] = [
                    Folder(self.spark, path).path
                ]

    def compact(self, table: Table, partitions: PartitionFilter = None) -> None:
        """Compact the many small directories written by a stream into one per partition."""
        with self.transaction() as transaction:
            transaction.rewrite(table, lambda df: df, partitions)

    def _settle(self) -> tuple[int, dict]:
        """Complete any pending renames of the latest commit, and return its version and state."""
        version = int((self.root / "_commits").last_name("[0-9]*") or 0)
        if version == 0:
            return 0, {}
        marker = json.loads((self.root / _commit_path(version)).read_text(_COMMIT_FILE))
        if marker["moves"] and (self.root / marker["moves"][-1][0]).exists():
            for source, target in marker["moves"]:
                (self.root / source).move_to(self.root / target)
        return version, marker["state"]

    def _publish(self, marker: dict) -> bool:
        staging_dir = self.work_area.staging()
        staging_dir.write_text(_COMMIT_FILE, json.dumps(marker))
        return staging_dir.publish_as(self.root / _commit_path(marker["number"]))


class Transaction:
    """One job's changes. DataFrames returned by its writes are valid until commit; use ``written`` afterwards."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self._work = f"_work/{uuid.uuid4().hex}"
        _, self._state = warehouse._settle()
        self._changed: dict = {}
        self._staged: dict[str, str] = {}
        self._replaced: set[str] = set()

    def read(self, table: Table, partitions: PartitionFilter = None) -> DataFrame:
        """Read ``table`` like ``Warehouse.read``, including this transaction's appends and rewrites."""
        return self._scan(table, self._folders(table, partitions))

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this transaction wrote to ``table``."""
        return self._scan(
            table,
            [folder for folder in self._staged if folder.startswith(f"{table.name}/")],
        )

    def has(self, table: Table) -> bool:
        """Return whether any files are stored for ``table``."""
        return bool(self._folders(table, None))

    def append(
        self,
        table: Table,
        df: DataFrame,
        regroup: bool = True,
        days: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Append ``df`` to ``table`` and return the written rows.

        ``regroup`` rebalances the rows into well-sized files, splitting large partitions. Disable it when each task
        already holds only a few table partitions. Passing the result of ``count_rows_per_partition`` as ``days``
        may avoid a recount.
        """
        return self._write(
            table, df, regroup, None if days is None else select_partition_days(days)
        )

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        partitions: PartitionFilter = None,
    ) -> DataFrame:
        """Overwrite ``partitions`` with ``transform`` applied to their rows, and return the written rows.

        ``transform`` must pass unrelated rows through unchanged, as it may also receive rows of other partitions.
        """
        replaced_dirs = self._folders(table, partitions)
        days = None
        if table.stray_dates and isinstance(partitions, Mapping):
            default_dirs = [
                folder
                for folder in replaced_dirs
                if _parse_partition(folder) == DEFAULT_PARTITION
            ]
            row_counts = Counter(partitions) + Counter(
                count_rows_per_partition(self._scan(table, default_dirs), table)
                if default_dirs
                else {}
            )
            days = select_partition_days(row_counts).union(
                map(_parse_partition, replaced_dirs)
            )
        written_df = self._write(
            table, transform(self._scan(table, replaced_dirs)), True, days
        )
        self._take_out(table, replaced_dirs)
        return written_df

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite all of ``table`` with ``df`` and return the written rows."""
        return self.rewrite(table, lambda _: df)

    def clear(self, *tables: Table) -> None:
        """Truncate ``tables``."""
        for table in tables:
            self._take_out(table, self._folders(table, None))

    def remove(self, table: Table, keys_df: DataFrame) -> int:
        """Delete and count the rows matching ``keys_df``. Only affected files are rewritten, without rebalancing."""
        stored_df = self.read(table)
        external_df = self._scan(table, self._adopted(table))
        matched_df = stored_df.withColumn("_file", col("_metadata.file_path")).join(
            keys_df, keys_df.columns, "left_semi"
        )
        matches_by_file = {
            _normalize_uri(file): count
            for file, count in matched_df.groupBy("_file").count().collect()
        }
        if matches_by_file:
            self._write(
                table,
                self._scan(table, list(matches_by_file)).join(
                    keys_df, keys_df.columns, "left_anti"
                ),
                False,
                None,
            )
            self._changed[f"adopted.{table.name}"] = list(
                map(_normalize_uri, external_df.inputFiles())
            )
            root = f"{self.warehouse.root.path}/"
            external_paths = set(self._adopted(table))
            self._take_out(
                table,
                [
                    file if file in external_paths else file.removeprefix(root)
                    for file in matches_by_file
                ],
            )
        return sum(matches_by_file.values())

    def counter(self, job: str, name: str) -> int:
        """Return the value of one of ``job``'s counters, defaulting to 0."""
        return (self._state | self._changed).get(f"{job}.{name}", 0)

    def count(self, job: str, increments: Mapping[str, int]) -> None:
        """Increment ``job``'s counters. If concurrent transactions increment the same one, the later commit fails."""
        for name, increment in increments.items():
            self._changed[f"{job}.{name}"] = self.counter(job, name) + increment

    def take_ids(self, table: Table, count: int) -> int:
        """Reserve ``count`` unused IDs for ``table``'s first column. They start right after the returned value."""
        if not self.counter("last_id", table.name) and self.has(table):
            [[max_id]] = (
                self.read(table)
                .select(greatest(F.max(table.columns[0]), lit(0)))
                .collect()
            )
            self.count("last_id", {table.name: max_id})
        self.count("last_id", {table.name: count})
        return self.counter("last_id", table.name) - count

    def _adopted(self, table: Table) -> list[str]:
        return (self._state | self._changed).get(f"adopted.{table.name}", [])

    def _folders(self, table: Table, partitions: PartitionFilter) -> list[str]:
        """List the paths to scan. Managed paths are relative to the warehouse root; external ones are full URIs."""
        if partitions is not None and not partitions:
            return []

        def should_scan(folder: str) -> bool:
            return (
                partitions is None
                or _parse_partition(folder) == DEFAULT_PARTITION
                or _parse_partition(folder) in partitions
            )

        table_dir = self.warehouse.root / table.name
        partition_glob = ",".join(
            name
            for name in table_dir.names("part=*")
            if should_scan(f"{table.name}/{name}")
        )
        committed = (
            [
                f"{table.name}/{path}"
                for path in table_dir.relative_paths(f"{{{partition_glob}}}/write=*")
            ]
            if partition_glob
            else []
        )
        staged = [
            folder
            for folder in self._staged
            if folder.startswith(f"{table.name}/") and should_scan(folder)
        ]
        return [
            *self._adopted(table),
            *(folder for folder in committed if folder not in self._replaced),
            *staged,
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        root = self.warehouse.root.path
        paths = (
            folder if ":/" in folder else f"{root}/{self._staged.get(folder, folder)}"
            for folder in folders
        )
        return self.spark.read.schema(table.schema).parquet(
            *map(escape_glob, paths), recursiveFileLookup=True
        )

    def _write(
        self, table: Table, df: DataFrame, regroup: bool, days: set[str] | None
    ) -> DataFrame:
        write_dir = f"write={uuid.uuid4().hex}"
        df = table.conform(df)
        staging_path = f"{self._work}/{write_dir}"
        target = self.warehouse.root / staging_path
        codec = get_event_codec(self.spark) if "event_id" in table.columns else None
        if table.dated_by is None and table.bucketed_by is None:
            df = df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
            df.write.parquet(target.path, compression=codec)
            written_dirs = {
                f"{table.name}/part={DEFAULT_PARTITION}/{write_dir}": staging_path
            }
        else:
            partition_col = partition_expr(table)
            if table.stray_dates:
                days = (
                    select_partition_days(count_rows_per_partition(df, table))
                    if days is None
                    else days
                )
                partition_col = when(
                    partition_col.isin(sorted(days)), partition_col
                ).otherwise(DEFAULT_PARTITION)
            df = df.withColumn("part", partition_col)
            df = df.hint("rebalance", "part") if regroup else df
            df = df.sortWithinPartitions("part", *table.sorted_by)
            df.write.partitionBy("part").parquet(target.path, compression=codec)
            written_dirs = {
                f"{table.name}/{partition}/{write_dir}": f"{staging_path}/{partition}"
                for partition in target.names("part=*")
            }
        self._staged.update(written_dirs)
        return self._scan(table, list(written_dirs))

    def _take_out(self, table: Table, paths: list[str]) -> None:
        external_paths = {path for path in paths if ":/" in path}
        self._changed[f"adopted.{table.name}"] = [
            path for path in self._adopted(table) if path not in external_paths
        ]
        self._replaced.update(
            path
            for path in paths
            if path not in external_paths and not self._staged.pop(path, None)
        )
        self.count("rewrites", {table.name: 1})

    def _commit(self) -> None:
        committed = not (self._changed or self._staged)
        while not committed:
            version, state = self.warehouse._settle()
            if conflicts := [
                name
                for name in self._changed
                if state.get(name) != self._state.get(name)
            ]:
                raise ConcurrentModificationError(
                    f"Another job has changed {min(conflicts)}."
                )
            obsolete_paths = [
                *self._replaced,
                *(
                    [_commit_path(version - _RETAINED_COMMITS)]
                    if version > _RETAINED_COMMITS
                    else []
                ),
            ]
            moves = [
                (staging_path, folder) for folder, staging_path in self._staged.items()
            ]
            moves += [
                (path, f"{self._work}/replaced/{path}") for path in obsolete_paths
            ]
            committed = self.warehouse._publish(
                {"number": version + 1, "state": state | self._changed, "moves": moves}
            )
        self.warehouse._settle()
        self._staged = {folder: folder for folder in self._staged}


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}"


def _parse_partition(folder: str) -> str:
    return (
        DEFAULT_PARTITION
        if ":/" in folder
        else folder.split("/")[1].removeprefix("part=")
    )


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)
