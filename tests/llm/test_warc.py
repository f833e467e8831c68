import gzip
import hashlib
import random

from pyspark.sql.functions import col, lit

from sensorloom.llm import queries
from sensorloom.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.support import assert_same_rows, dicts, run_duckdb, frame, sorted_tuples

RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    RESPONSE_HEADERS + b"5;note=1\r\nHello\r\nA\r\n,\r\n0\r\n you\r\n0\r\nX: y\r\n\r\n"
)


def pages(spark, rows, payload_type="string"):
    column_names = ("page_id", "url", "html")
    return frame(
        spark,
        f"page_id long, url string, html {payload_type}",
        (dict(zip(column_names, row)) for row in rows),
    )


def record(block, *headers):
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(record_id, block, *extra_headers):
    return record(
        block,
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type:\r\n application/http",
        *extra_headers,
    )


def segments(record_id, block, size, total=None):
    parts = [block[start : start + size] for start in range(0, len(block), size)]
    final_headers = [f"WARC-Segment-Total-Length: {total or len(block)}"]
    continuation_headers = [
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {record_id}",
    ]
    return [response(record_id, parts[0], "WARC-Segment-Number: 1")] + [
        record(
            part,
            *continuation_headers,
            f"WARC-Segment-Number: {number}",
            *(final_headers if number == len(parts) else []),
        )
        for number, part in enumerate(parts[1:], 2)
    ]


def test_round_trips_pages_segmented_across_files(spark, tmp_path):
    long_html = "<p>é\0\r\n\r\nWARC/1.1\r\n0\r\n\r\n</p>" * 900
    boundary_html = "x" * 100
    short_html = "x" * 99
    rows = [
        (5, "http://a.example/ü b\r\n", long_html),
        (3, None, long_html),
        (None, "", long_html),
        (7, "u", boundary_html),
        (8, "u", boundary_html),
    ]
    rows += [
        (9, "u", short_html),
        (10, "u", short_html),
        (10, "u", short_html),
        (11, "u", None),
        (-12, "u", ""),
    ]
    pages_df = pages(spark, rows).withColumns(
        {name: lit(1) for name in ("digest", "record_id", "payload")}
    )
    write_archives(
        pages_df,
        str(tmp_path / "w[1]"),
        ArchiveLayout(segment_bytes=150, chunk_bytes=37, records_per_file=50),
    )
    captures_df = resolve_revisits(read_archives(spark, str(tmp_path / "w[1]")))
    actual = sorted_tuples(
        captures_df,
        "page_id",
        "record_type",
        "original_page_id",
        "payload",
        "url",
        "fault",
    )
    assert actual == [
        (None, "revisit", 3, long_html.encode(), "", None),
        (-12, "response", None, b"", "u", None),
        (3, "response", None, long_html.encode(), None, None),
        (
            5,
            "revisit",
            3,
            long_html.encode(),
            "http://a.example/%C3%BC%20b%0D%0A",
            None,
        ),
        (7, "response", None, boundary_html.encode(), "u", None),
        (8, "revisit", 7, boundary_html.encode(), "u", None),
        *(
            (page_id, "response", None, short_html.encode(), "u", None)
            for page_id in (9, 10, 10)
        ),
        (11, "response", None, b"", "u", None),
    ]


def test_writes_standard_gzip_members_and_preserves_binary_payloads(spark, tmp_path):
    payload = random.Random(0).randbytes(3_000_000)
    write_archives(pages(spark, [(1, "u", payload)], "binary"), str(tmp_path / "w"))
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "w").glob("part-*")
    )
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and content.endswith(b"0\r\n\r\n\r\n\r\n")
    assert (
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}".encode()
        in content
    )
    assert sorted_tuples(
        read_archives(spark, str(tmp_path / "w")), "payload", "segments"
    ) == [(payload, 184)]


def test_reassembles_out_of_order_external_segments_and_reports_corrupt_records(
    spark, tmp_path
):
    # The records are synthetic, and most are deliberately corrupt.
    complete, gapped, conflicting = (
        segments(record_id, CHUNKED_RESPONSE, 8)
        for record_id in ("whole", "gap", "clash")
    )
    records = [
        *complete,
        complete[3],
        *gapped[:4],
        *gapped[5:],
        *conflicting,
        segments("clash", CHUNKED_RESPONSE.upper(), 8)[3],
    ]
    records += [
        *segments("headless", CHUNKED_RESPONSE, 30)[1:],
        *segments("endless", CHUNKED_RESPONSE, 30)[:-1],
    ]
    records += [
        *segments("length", CHUNKED_RESPONSE, 30, total=5),
        response("cut", CHUNKED_RESPONSE[:-20]),
    ]
    records += [
        response("bare", b"HTTP/1.1"),
        response("plain", b"HTTP/1.0 200 OK\n\n5\r\n"),
    ]
    records += [record(b"", "WARC-Type: revisit", "WARC-Record-ID: lost")]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + response("tail", CHUNKED_RESPONSE)[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    assert sorted_tuples(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "record_id",
        "fault",
        "payload",
    ) == [
        (None, "bad_header", None),
        (None, "truncated_archive", None),
        ("bare", "bad_http_head", None),
        ("clash", "conflicting_segments", None),
        ("cut", "bad_chunks", None),
        ("endless", "missing_segment", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("length", "wrong_total_length", None),
        ("lost", "missing_original", None),
        ("plain", None, b"5\r\n"),
        ("whole", None, b"Hello,\r\n0\r\n you"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "w"))
    assert dicts(resolve_revisits(read_archives(spark, str(tmp_path / "w")))) == []


def test_archive_round_trip_matches_reference_sql(spark, data_root, tmp_path):
    pages_df = queries.read_corpus_table(spark, data_root / "sf0.01", "pages")
    duplicates_df = pages_df.filter("page_id % 3 = 0").withColumn(
        "page_id", 10_000 - col("page_id")
    )
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        queries.archive_round_trip(spark, tmp_path),
        run_duckdb(tmp_path, queries.ARCHIVE_ROUND_TRIP_SQL),
    )
