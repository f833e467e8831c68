"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_BLOCK_BYTES = 2**31 - 1


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return _CRLF.join([b"WARC/1.1", *lines, b"", block, b"", b""])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in filter(bytes.strip, stream):
            headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
            content_length = number(headers.get("content-length"))
            if content_length is None or not 0 <= content_length <= _MAX_BLOCK_BYTES:
                raise WarcFormatError("bad_header")
            block = stream.read(content_length)
            if len(block) < content_length:
                raise WarcFormatError("truncated_archive")
            yield headers, block
    except EOFError as error:
        raise WarcFormatError("truncated_archive") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("bad_compression") from error


def number(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning ``None`` if it is missing or invalid."""
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def build_response_header(media_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message with chunked encoding removed. Any content encoding is left intact."""
    separator = _BLANK_LINE_PATTERN.search(message)
    if separator is None:
        raise WarcFormatError("bad_http_head")
    transfer_encoding = _read_headers(io.BytesIO(message[: separator.end()])).get(
        "transfer-encoding", ""
    )
    return (
        _decode_chunked(message, separator.end())
        if transfer_encoding.lower().endswith("chunked")
        else message[separator.end() :]
    )


def _decode_chunked(message: bytes, offset: int) -> bytes:
    """Decode the chunked body starting at ``offset``, ignoring chunk extensions and trailers."""
    chunks = []
    while chunk_header := _CHUNK_HEADER_PATTERN.match(message, offset):
        data_end = chunk_header.end() + int(chunk_header[1], 16)
        if data_end == chunk_header.end():
            return b"".join(chunks)
        terminator = _CHUNK_END_PATTERN.match(message, min(data_end, len(message)))
        if terminator is None:
            break
        chunks.append(message[chunk_header.end() : data_end])
        offset = terminator.end()
    raise WarcFormatError("bad_chunks")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers
