"""Secret detection using regex patterns, plus structural validation of encoded keys and tokens."""

import base64
import json
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from sensorloom.llm.batches import map_texts
from sensorloom.llm.key_formats import detect_private_key
from sensorloom.llm.spans import SPANS_SCHEMA, Span

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_SECRET_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_SECRET_PATTERN = re.compile(r"[0-9a-f]{16,}")

# Encoded prefixes of a DER sequence, an OpenSSH container and a complete PEM file.
_BASE64_START_PATTERN = re.compile(r"M[A-I](?=[A-Za-z0-9+/_-]{30})|b3BlbnNzaC1rZXktdjE")
_HEX_START_PATTERN = re.compile(r"(?:30|6[Ff][: ]?70)(?=(?:[: ]?[0-9A-Fa-f]{2}){14})")
_ENCODED_PEM_PATTERN = re.compile(r"LS0tLS1CRUdJTi[A-Za-z0-9+/]+={0,2}")
# Encoded keys are often line-wrapped, and the line breaks may be JSON-escaped.
_BASE64_CHUNK_PATTERN = re.compile(r"(?:\s|\\[rn])*+([A-Za-z0-9+/_-]+)")
_HEX_CHUNK_PATTERN = re.compile(r"(?:[\s:]|\\[rn])*+([0-9A-Fa-f]+)")
_PADDING_PATTERN = re.compile(r"={0,2}")
# Large enough for a 32,768-bit RSA key in colon-separated hex.
_MAX_KEY_TEXT_LENGTH = 2**16

_JWT_PATTERN = re.compile(r"(?a)(e(?<![\w-]e)[wy][\w-]{10,}+)\.([\w-]*+)\.([\w-]{40,})")
# Signature lengths in bytes of the JSON Web Signature algorithms (RFC 7518, 8037 and 8812).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025, 64)
    ),
}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column of spans found in the full text, sorted by start offset and then by ``KINDS`` order.

    Regexes match password, secret, token and API key assignments, access key ids, and long hex strings.
    Base64 and hex candidates are decoded and reported as a ``private_key`` only if their nested length fields match
    a known key format, or as a ``signed_token`` only if the header's algorithm matches the signature length.
    ``evidence`` then holds the format. Spans of different kinds may overlap; null or empty text has no spans.
    """
    return docs.withColumn(
        "secrets",
        map_texts(lambda texts: map(_find_secret_spans, texts), text, SPANS_SCHEMA),
    )


def _find_secret_spans(text: str) -> list[Span]:
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_SECRET_LENGTH
    )
    spans = [
        *(Span("assign", *match.span()) for match in assignments),
        *(
            Span("access", *match.span())
            for match in _ACCESS_KEY_PATTERN.finditer(text)
        ),
        *(Span("hex", *match.span()) for match in _HEX_SECRET_PATTERN.finditer(text)),
        *_find_base64_keys(text),
        *_find_encoded_keys(
            text, _HEX_START_PATTERN, _HEX_CHUNK_PATTERN, _decode_hex, bits=4
        ),
        *_find_base64_pem_keys(text),
        *_find_jwts(text),
    ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_base64_keys(text: str) -> Iterator[Span]:
    return _find_encoded_keys(
        text, _BASE64_START_PATTERN, _BASE64_CHUNK_PATTERN, _decode_base64, bits=6
    )


def _find_encoded_keys(
    text: str,
    start_pattern: re.Pattern,
    chunk_pattern: re.Pattern,
    decode: Callable[[str], bytes],
    bits: int,
) -> Iterator[Span]:
    """Find private keys encoded with ``bits`` bits per character. The parsed key size determines the span's end."""
    pos = 0
    while candidate := start_pattern.search(text, pos):
        start = pos = candidate.start()
        chunks = []
        while match := chunk_pattern.match(text, pos, start + _MAX_KEY_TEXT_LENGTH):
            chunks.append(match)
            pos = match.end()
        key = detect_private_key(decode("".join(match[1] for match in chunks)))
        if key is None:
            pos = chunks[0].end()
            continue
        offsets = [offset for match in chunks for offset in range(*match.span(1))]
        pos = _PADDING_PATTERN.match(
            text, offsets[(8 * key.size - 1) // bits] + 1
        ).end()
        yield Span("private_key", start, pos, key.format)


def _find_base64_pem_keys(text: str) -> Iterator[Span]:
    """Find private keys in base64-encoded PEM files, as used in deployment manifests."""
    for match in _ENCODED_PEM_PATTERN.finditer(text):
        if key_span := next(
            _find_base64_keys(_decode_base64(match[0].rstrip("=")).decode("latin-1")),
            None,
        ):
            yield Span("private_key", *match.span(), key_span.evidence)


def _find_jwts(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        try:
            algorithm = json.loads(_decode_base64(match[1]))["alg"]
            signature_sizes = _SIGNATURE_SIZES[algorithm]
        except (ValueError, KeyError, TypeError, RecursionError):
            continue
        if len(match[2]) % 4 != 1 and len(_decode_base64(match[3])) in signature_sizes:
            yield Span("signed_token", *match.span(), f"jws_{algorithm.lower()}")


def _decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping a trailing character that cannot form a full byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])
