"""Tests for secret detection. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

from pyspark.sql.functions import lit

from sensorloom.llm import queries
from sensorloom.llm.credentials import find_secrets
from tests.llm.support import column, documents, prose
from tests.support import dicts

RANDOM_BYTES = random.Random(0).randbytes(4096)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(2).lstrip(b"\0") or b"\0"
    return (
        bytes([tag])
        + (
            length_bytes
            if len(content) < 128
            else bytes([128 + len(length_bytes)]) + length_bytes
        )
        + content
    )


def integers(*numbers):
    return [
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    ]


def encode_ssh_fields(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes([0x2B, 0x65, 0x70])))
KEYS = {
    "pkcs1": encode_der(0x30, *integers(0, P * Q, 65537, P + 2, P, Q, 3, 5, 7)),
    "dsa": encode_der(0x30, *integers(0, 4 * P + 1, P, 2, 3, 5)),
    "pkcs8": encode_der(
        0x30,
        *integers(0),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "sec1": encode_der(
        0x30,
        *integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81")),
    ),
    "pkcs8_encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(b"pub", RANDOM_BYTES[:90]),
}


def plain_matches(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 12
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def find_confirmed_secrets(spark, texts):
    spans_per_doc = column(find_secrets(documents(spark, texts)), "secrets")
    return [
        [
            (span["evidence"], text[span["start"] : span["end"]])
            for span in spans
            if span["evidence"] != "pattern"
        ]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_confirms_private_keys_in_all_encodings_with_exact_spans(spark):
    cases = []
    for key_format, key in KEYS.items():
        lines = textwrap.wrap(b64(key), 64)
        pem = "\n".join(
            ["-----BEGIN MADE-UP KEY-----", *lines, "-----END MADE-UP KEY-----"]
        )
        encoded_keys = [
            b64(key),
            "\r\n  ".join(lines),
            "\\n".join(lines),
            key.hex(),
            key.hex(":").upper(),
            b64(pem.encode()),
        ]
        cases += [(key_format, encoded) for encoded in encoded_keys]
    assert find_confirmed_secrets(
        spark, [f"é 😀 {encoded} and a bad face" for _, encoded in cases]
    ) == [[case] for case in cases]


def test_confirms_jwts_only_when_signature_length_matches_algorithm(spark):
    valid_jwts = [
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"alg": "RS256"}, 256),
    ]
    invalid_jwts = [
        make_jwt({"alg": "HS256"}, 40),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"alg": []}, 32),
        make_jwt({"typ": "JWT"}, 32),
    ]
    actual = find_confirmed_secrets(
        spark, [f"Bearer {token}." for token in valid_jwts + invalid_jwts]
    )
    assert actual == [
        [("jws_hs256", valid_jwts[0])],
        [("jws_rs256", valid_jwts[1])],
        [],
        [],
        [],
        [],
    ]


def test_does_not_confirm_public_or_malformed_keys(spark):
    nested_der = b""
    for _ in range(2000):
        nested_der = encode_der(0x30, nested_der)
    negative_cases = [
        encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, RANDOM_BYTES[:33])),
        encode_der(0x30, *integers(0, P * Q + 2, 65537, P + 2, P, Q, 3, 5, 7)),
        KEYS["pkcs8"].replace(b"\x04\x22", b"\x04\x21"),
        KEYS["pkcs1"][:-9],
        KEYS["openssh"][:-9],
        nested_der,
        *(b"\x30" + RANDOM_BYTES[start : start + 300] for start in range(500)),
    ]
    assert not any(
        find_confirmed_secrets(
            spark,
            [encode(data) for data in negative_cases for encode in (b64, bytes.hex)],
        )
    )


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"=:\"' \n😀",
        "Token",
        "API_key",
        "ſecret",
        "passwd=",
        "AKIA",
        "MADEUP00",
        "deadbeef",
        "01234567",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    spans_per_doc = column(find_secrets(documents(spark, texts)), "secrets")
    assert [
        [(s["kind"], s["start"], s["end"]) for s in spans] for spans in spans_per_doc
    ] == list(map(plain_matches, texts))
    assert {span["kind"] for spans in spans_per_doc for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_handles_nulls_long_text_duplicates_column_collisions_and_empty_input(spark):
    docs_df = documents(
        spark, [None, "", f"{prose(0, 200_000)} secret: made-up-value"]
    ).withColumn("secrets", lit(1))
    assert [
        len(spans) for spans in column(find_secrets(docs_df.union(docs_df)), "secrets")
    ] == [0, 0, 0, 0, 1, 1]
    assert dicts(find_secrets(documents(spark, []))) == []


def test_secret_scan_returns_expected_spans_and_digests(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = column(queries.read_corpus_table(spark, data_dir, "documents"), "text")
    serialized_spans = [
        ",".join(":".join(map(str, match)) for match in plain_matches(text))
        for text in texts
    ]
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest(), spans.count("hex"))
        for spans in serialized_spans
    ]
    rows = dicts(queries.secret_scan(spark, data_dir), "doc_id")
    assert [
        (row["spans"], row["base_sha256"], row["n_hex"]) for row in rows
    ] == expected
