"""Write pages as segmented, deduplicated WARC records, and read and reassemble them."""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnull,
    length,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.llm import warc_format
from sensorloom.llm.warc_format import WarcFormatError, number
from sensorloom.operators.skew import broadcast_if_small
from sensorloom.sources.folders import escape_glob

CAPTURE_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to string, "
    "headers map<string,string>, payload binary, segments int, archive string, fault string"
)
_SEGMENT_SCHEMA = "origin string, number long, total long, fields array<array<string>>, block binary, archive string"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096
_MAX_RECORD_BYTES = 2**24


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive layout settings. A file holds at most ``records_per_file`` blocks of up to ``segment_bytes`` each."""

    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    records_per_file: int = 8192
    min_revisit_bytes: int = 100
    media_type: str = "text/html; charset=utf-8"

    def __post_init__(self):
        if not (
            0 < self.segment_bytes <= _MAX_RECORD_BYTES // 2 and self.chunk_bytes > 0
        ):
            raise ValueError(
                "Segments hold from 1 byte to 8 MiB, and chunks at least 1 byte."
            )


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to the new directory ``path``, each as a separate gzip member.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest key (nulls last)
    becomes the response and the others become revisit records. Responses use chunked transfer encoding and are split
    into continuation records if they exceed the segment size. Text is stored as UTF-8 and a null payload as empty.
    A null key or URL omits its header, and URLs are percent-encoded as needed. Duplicate rows write duplicate records.
    """
    content = coalesce(col(payload_col).cast("binary"), lit(b""))
    df = pages.select(
        col(key_col).cast("long").alias("page_id"),
        col(url_col).alias("url"),
        content.alias("payload"),
    )
    record_id = concat(
        lit("<urn:sha256:"),
        sha2(to_json(struct("page_id", "url", "digest")), 256),
        lit(">"),
    )
    df = df.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", record_id
    )
    records = df.join(
        broadcast_if_small(_find_revisits(df, layout.min_revisit_bytes)),
        "record_id",
        "left",
    )

    date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = _flat_map(
        records, partial(_compress_records, layout=layout, date=date), "member binary"
    )
    # A gzip member under 16 MiB uncompressed ends with a zero byte. The text writer emits that byte as its line
    # separator, so the archives are written with Spark's commit protocol on any file system.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        path, compression="none", lineSep="\0"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into one ``CAPTURE_SCHEMA`` row per logical record.

    Segments may be spread across files in any order. Only segments are shuffled: they are grouped by origin ID, sorted
    by number and validated against the total length. HTTP headers and chunked encoding are stripped. Corrupt data does
    not fail the job: the record, or the unreadable remainder of a file, becomes a row with a ``fault`` and no payload.
    Revisits have no payload until ``resolve_revisits``. Files and payloads are limited to Spark's 2 GB per value.
    """
    files = spark.read.format("binaryFile").load(
        escape_glob(path), recursiveFileLookup=True
    )
    files = files.select("path", "content")
    segments = _flat_map(files, _read_segments, _SEGMENT_SCHEMA)
    groups = segments.groupBy("origin").agg(
        sort_array(collect_set(struct("number", "total", "fields", "block"))).alias(
            "parts"
        ),
        count_if(col("number") == 1).alias("copies"),
        min_by("archive", "number").alias("archive"),
    )
    return _flat_map(files, _read_unsegmented_records, CAPTURE_SCHEMA).union(
        _flat_map(groups, _reassemble_segments, CAPTURE_SCHEMA)
    )


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, and add that page ID as ``original_page_id``.

    A revisit whose response is missing or corrupt gets the fault ``missing_original``.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = captures.filter(
        (col("record_type") == "response") & col("fault").isNull()
    )
    originals = responses.select("record_id", struct("page_id", *columns)).toDF(
        "refers_to", "_original"
    )
    revisits = captures.filter(is_revisit).join(
        originals.distinct(), "refers_to", "left"
    )
    original = col("_original")
    resolved = revisits.withColumns(
        {
            **{name: original[name] for name in columns},
            "original_page_id": original["page_id"],
            "fault": coalesce("fault", when(original.isNull(), "missing_original")),
        }
    )
    non_revisits = captures.filter(~is_revisit).withColumn(
        "original_page_id", lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved.drop("_original"))


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``record_id`` and ``refers_to`` for rows with a duplicate payload, shuffling digests, not payloads."""
    candidates = df.filter(length("payload") >= min_bytes).select(
        "digest", "page_id", "record_id"
    )
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    duplicate_digests = (
        candidates.groupBy("digest")
        .agg(original_id.alias("refers_to"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = candidates.join(broadcast_if_small(duplicate_digests), "digest").filter(
        col("record_id") != col("refers_to")
    )
    return revisits.select("record_id", "refers_to").distinct()


def _compress_records(page: dict, layout: ArchiveLayout, date: str) -> Iterator[dict]:
    for headers, block in _build_page_records(page, layout, date):
        record = warc_format.serialize_record(headers, block)
        if len(record) >= _MAX_RECORD_BYTES:
            raise ValueError(f"The URL of page {page['page_id']} is longer than 8 MiB.")
        yield {"member": zlib.compress(record, level=1, wbits=31)[:-1]}


def _build_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[tuple[dict, bytes]]:
    origin_id = page["record_id"]
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
    }
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_format.build_response_header(layout.media_type)
    if page["refers_to"]:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": page["refers_to"],
        }
        yield response_headers | revisit_headers, http_header
        return
    block = http_header + warc_format.chunked(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    yield response_headers | {
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None
    }, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            **common_headers,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation_headers, block[start : start + segment_bytes]


def _segment_origin_id(headers: dict[str, str]) -> str | None:
    """Return the origin ID shared by all segments of a record, or ``None`` for an unsegmented record."""
    segment_number = number(headers.get("warc-segment-number"))
    return (
        None
        if segment_number is None
        else headers.get(
            "warc-record-id" if segment_number == 1 else "warc-segment-origin-id"
        )
    )


def _read_unsegmented_records(file: dict) -> Iterator[dict]:
    try:
        for headers, block in warc_format.parse_records(file["content"]):
            if _segment_origin_id(headers) is None:
                is_malformed_segment = (
                    "warc-segment-number" in headers
                    or headers.get("warc-type") == "continuation"
                )
                yield _build_capture(
                    headers,
                    block,
                    1,
                    file["path"],
                    "bad_header" if is_malformed_segment else None,
                )
    except WarcFormatError as error:
        yield {"archive": file["path"], "fault": str(error)}


def _read_segments(file: dict) -> Iterator[dict]:
    """Yield a file's segments up to the first format error, which ``_read_unsegmented_records`` reports."""
    try:
        for headers, block in warc_format.parse_records(file["content"]):
            if (origin_id := _segment_origin_id(headers)) is not None:
                segment_number = number(headers["warc-segment-number"])
                yield {
                    "origin": origin_id,
                    "number": segment_number,
                    "total": number(headers.get("warc-segment-total-length")),
                    "fields": list(headers.items()) if segment_number == 1 else [],
                    "block": block,
                    "archive": file["path"],
                }
    except WarcFormatError:
        return


def _reassemble_segments(group: dict) -> Iterator[dict]:
    segments = group["parts"]
    blocks = {segment["number"]: segment["block"] for segment in segments}
    block = b"".join(blocks.values())
    total_length = segments[-1]["total"]
    if any(segment["block"] != blocks[segment["number"]] for segment in segments):
        fault = "conflicting_segments"
    elif total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        fault = "missing_segment"
    else:
        fault = None if total_length == len(block) else "wrong_total_length"
    headers = dict(segments[0]["fields"]) or {"warc-record-id": group["origin"]}
    capture = _build_capture(headers, block, len(blocks), group["archive"], fault)
    for _ in range(max(1, group["copies"])):
        yield capture


def _build_capture(
    headers: dict[str, str],
    block: bytes,
    segment_count: int,
    archive_path: str,
    fault: str | None,
) -> dict:
    payload = None
    if fault is None and headers.get("warc-type") != "revisit":
        try:
            is_http = (
                headers.get("content-type", "").lower().startswith("application/http")
            )
            payload = warc_format.extract_http_payload(block) if is_http else block
        except WarcFormatError as error:
            fault = str(error)
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": number(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": list(headers.items()),
        "payload": payload,
        "segments": segment_count,
        "archive": archive_path,
        "fault": fault,
    }


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results, emitting Arrow batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for output_row in (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in func(row)
        ):
            buffer.append(output_row)
            buffered_bytes += sum(
                len(value) for value in output_row.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
