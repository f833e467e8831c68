"""Read a directory of uploaded CSV files, each with its own header.

Spark's CSV reader applies one header to all files. Uploads are therefore read as text lines, which still
splits a large file across many tasks, and each line is joined to the header of its source file.

An upload is normally a single file. A very large one may instead be a ``file_name=<name>`` directory of
part files that each start with the header, as written by ``partitionBy("file_name")``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from sensorloom.functions.csv_cells import split_cells
from sensorloom.operators.skew import broadcast_if_small
from sensorloom.scratch import cached
from sensorloom.sources.folders import escape_glob


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files of any extension as text lines, with the columns of ``with_file_metadata``."""
    return with_file_metadata(
        spark.read.text(
            list(map(escape_glob, paths)), lineSep="\n", recursiveFileLookup=True
        )
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line from Spark's text source with its file path and the start offset of its input split."""
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


@contextmanager
def headed_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Add ``file_name``, ``line_no`` and the parsed ``header`` to a batch from ``with_file_metadata``.

    ``line_index`` is a zero-based index across all files. Line numbers are derived from per-block row
    counts, so only one row per block is sorted and the lines themselves are not shuffled.
    """
    with cached(lines.withColumn("row", monotonically_increasing_id())) as lines_df:
        blocks_df = lines_df.groupBy("path", "block").agg(
            F.min("row").alias("first_row"), count("*").alias("size")
        )
        offsets = {
            "before_in_file": F.sum("size").over(
                Window.partitionBy("path").orderBy("block")
            )
            - col("size"),
            "before_in_batch": F.sum("size").over(Window.orderBy("path", "block"))
            - col("size"),
        }
        index_in_block = col("row") - col("first_row")
        numbered_df = lines_df.join(
            broadcast_if_small(blocks_df.withColumns(offsets)), ["path", "block"]
        ).select(
            "path",
            (col("before_in_file") + index_in_block + 1).alias("line_no"),
            (col("before_in_batch") + index_in_block).alias("line_index"),
            "line_text",
        )
        headers_df = numbered_df.filter(col("line_no") == 1).select(
            "path",
            _extract_upload_name(col("path")).alias("file_name"),
            col("line_text").alias("header"),
        )
        yield numbered_df.join(broadcast_if_small(headers_df), "path").withColumn(
            "header", split_cells(col("header"))
        )


def unescape_path(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, ``+`` is a literal plus sign."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _extract_upload_name(uri: Column) -> Column:
    path = unescape_path(uri)
    folder_name = regexp_extract(path, "/file_name=([^/]+)/", 1)
    return when(folder_name != "", unescape_path(folder_name)).otherwise(
        substring_index(path, "/", -1)
    )
