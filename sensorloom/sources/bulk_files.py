"""Readers for folders of mixed-format bulk files, with the format detected from the file suffix."""

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorloom.functions.text import null_if_empty
from sensorloom.scratch import new_scratch_path
from sensorloom.sources.csv_uploads import with_file_metadata, unescape_path
from sensorloom.sources.folders import Folder, escape_glob
from sensorloom.sources.uploads import copy_hidden_files, get_upload_name
from sensorloom.tables import TIME

CSV_SUFFIXES = ("csv", "csv.gz")
PARQUET_SUFFIXES = ("parquet", "pq")

_FOOTER_READER_THREADS = 16


@dataclass(frozen=True)
class _Part:
    """The raw rows and inferred column types of a group of files with the same format and layout."""

    suffix: str
    rows: DataFrame
    types: dict[str, str]

    def empty_among(self, names: Collection[str]) -> set[str]:
        """Return the columns in ``names`` that are typed as string but contain only null or empty values."""
        candidates = [name for name in names if self.types.get(name) == "string"]
        counts = (
            self.rows.select(
                *(F.count(null_if_empty(_quoted_col(name))) for name in candidates)
            ).first()
            if candidates
            else []
        )
        return {name for name, count in zip(candidates, counts) if count == 0}

    def without(self, names: Collection[str]) -> "_Part":
        return _Part(
            self.suffix,
            self.rows,
            {
                name: sql_type
                for name, sql_type in self.types.items()
                if name not in names
            },
        )

    def typed(self, string_columns: Collection[str]) -> DataFrame:
        columns = (
            (
                null_if_empty(_quoted_col(name).cast("string"))
                if name in string_columns
                else _quoted_col(name).cast(sql_type)
            ).alias(name)
            for name, sql_type in self.types.items()
        )
        return self.rows.select(*columns, lit(self.suffix).alias("file_format"))


def read_bulk_folder(
    spark: SparkSession, folder: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read all supported files, union them by column name and add a ``file_format`` column.

    CSV column types are inferred. To preserve IDs such as ``007``, a column remains a string if it is
    listed in ``text_columns`` or contains text in any file. Empty strings become null in every format.
    Large CSV files are split across tasks unless they contain a line break inside a quoted field.
    """
    parts, folders = [], _get_readable_folders(spark, folder)
    for suffix in (*CSV_SUFFIXES, *PARQUET_SUFFIXES):
        read_options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": _case_insensitive_glob(suffix),
        }
        if (
            not spark.read.format("binaryFile")
            .options(**read_options)
            .load(folders)
            .inputFiles()
        ):
            continue
        if suffix in PARQUET_SUFFIXES:
            parquet_df = spark.read.options(**read_options).parquet(
                *folders, mergeSchema=True
            )
            parts.append(_Part(suffix, parquet_df, dict(parquet_df.dtypes)))
        else:
            lines_df = with_file_metadata(
                spark.read.options(**read_options).text(folders)
            )
            parts += [
                _read_csv(spark, suffix, paths, multiline)
                for paths, multiline in _group_csv_files_by_layout(lines_df)
            ]
    if not parts:
        raise ValueError(
            f"{folder} holds no file with a suffix among {CSV_SUFFIXES + PARQUET_SUFFIXES}."
        )

    non_string_columns = {
        name
        for part in parts
        for name, sql_type in part.types.items()
        if sql_type != "string"
    }
    parts = [part.without(part.empty_among(non_string_columns)) for part in parts]
    string_columns = {
        name
        for part in parts
        for name, sql_type in part.types.items()
        if sql_type == "string"
    }
    typed_dfs = (part.typed(string_columns.union(text_columns)) for part in parts)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), typed_dfs
    )


def list_unsupported_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every file that ``read_bulk_folder`` does not support, without reading file contents."""
    visible_files_df = (
        spark.read.format("binaryFile")
        .load(escape_glob(str(folder)), recursiveFileLookup=True)
        .select("path")
    )
    hidden_paths = pa.array(
        [file.path for file in Folder(spark, folder).hidden_files()], pa.string()
    )
    suffix_pattern = "|".join((*CSV_SUFFIXES, *PARQUET_SUFFIXES)).replace(".", r"\.")
    all_files_df = visible_files_df.union(
        spark.createDataFrame(pa.table({"path": hidden_paths}))
    )
    return all_files_df.filter(~col("path").rlike(rf"(?i)\.(?:{suffix_pattern})\z"))


def group_parquet_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[StructType | None, list[str]]]:
    """Group ``paths`` by schema, with non-Parquet files grouped under ``None``. Only footers are read."""

    def read_schema(path: str) -> StructType | None:
        try:
            return spark.read.parquet(
                escape_glob(path), recursiveFileLookup=True
            ).schema
        except Py4JJavaError as error:
            if "not a Parquet file" not in str(error):
                raise
            return None

    schema_groups: dict[str, tuple[StructType | None, list[str]]] = {}
    with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
        for path, schema in zip(paths, pool.map(read_schema, paths)):
            schema_groups.setdefault(repr(schema), (schema, []))[1].append(path)
    return list(schema_groups.values())


def read_with_row_index(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> tuple[DataFrame, int]:
    """Read Parquet files as ``row``, ``file_name`` and a zero-based ``row_index``, and also return the total row count.

    The index is derived from per-file row counts, which avoids shuffling the rows.
    """
    source_df = spark.read.schema(schema).parquet(
        *map(escape_glob, paths), recursiveFileLookup=True
    )
    metadata = source_df.metadataColumn("_metadata")
    rows_df = source_df.select(
        struct("*").alias("row"),
        metadata.file_path.alias("path"),
        metadata.row_index.alias("place"),
    )
    row_counts = dict(sorted(rows_df.groupBy("path").count().collect()))
    file_offsets = [
        (path, get_upload_name(unquote(path)), offset)
        for path, offset in zip(row_counts, accumulate(row_counts.values(), initial=0))
    ]
    joined_df = rows_df.join(
        broadcast(
            spark.createDataFrame(
                file_offsets, "path string, file_name string, start long"
            )
        ),
        "path",
    )
    return joined_df.select(
        "row", "file_name", expr("start + place AS row_index")
    ), sum(row_counts.values())


def _get_readable_folders(spark: SparkSession, folder: str) -> list[str]:
    staging_dir = Folder(spark, new_scratch_path(spark, "uploads"))
    copy_hidden_files(Folder(spark, folder), staging_dir)
    return [escape_glob(str(folder)), escape_glob(staging_dir.path)]


def _case_insensitive_glob(suffix: str) -> str:
    return "*." + "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in suffix
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _group_csv_files_by_layout(lines_df: DataFrame) -> list[tuple[list[str], bool]]:
    """Group CSV files by header and by whether they need multiline parsing (a line has unbalanced quotes).

    Files with different headers must be read separately, since the CSV reader applies one header to all its inputs.
    Only one row per path is collected to the driver, which already holds those paths in Spark's file listing.
    """
    line = col("line_text")
    quote_count = length(line) - length(replace(line, lit('"')))
    indexed_df = lines_df.withColumn(
        "row", when(col("block") == 0, monotonically_increasing_id())
    )
    files_df = indexed_df.groupBy("path").agg(
        min_by(xxhash64(line), "row"), bool_or(quote_count % 2 == 1)
    )
    paths_by_layout: dict[tuple[int, bool], list[str]] = {}
    for path, header_hash, multiline in files_df.withColumn(
        "path", unescape_path(col("path"))
    ).toLocalIterator():
        paths_by_layout.setdefault((header_hash, multiline), []).append(
            escape_glob(path)
        )
    return sorted(
        (sorted(paths), multiline) for (_, multiline), paths in paths_by_layout.items()
    )


def _read_csv(
    spark: SparkSession, suffix: str, paths: list[str], multiline: bool
) -> _Part:
    options = {"header": True, "escape": '"', "multiLine": multiline}
    inferred_dtypes = spark.read.csv(paths, inferSchema=True, **options).dtypes
    types = {
        name: TIME if sql_type == "timestamp" else sql_type
        for name, sql_type in inferred_dtypes
    }
    return _Part(suffix, spark.read.csv(paths, **options), types)
