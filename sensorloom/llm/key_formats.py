"""Detect private keys by parsing their binary structure: DER (X.690) or the OpenSSH container format."""

from typing import NamedTuple

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 12
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OID prefixes of the password-based encryption (PBE) schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)


class PrivateKeyInfo(NamedTuple):
    format: str
    size: int


class _DerElement(NamedTuple):
    tag: int
    content: bytes
    children: list
    end: int


def detect_private_key(data: bytes) -> PrivateKeyInfo | None:
    """Return the format and byte length of the private key at the start of ``data``.

    Return None for anything else, including public keys and certificates.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return PrivateKeyInfo("openssh", _openssh_key_size(data))
        root = _parse_der_element(data, 0, 0)
    except (ValueError, IndexError):
        return None
    key_format = _detect_der_format(root.children) if root.tag == _SEQUENCE else None
    return PrivateKeyInfo(key_format, root.end) if key_format else None


def _parse_der_element(data: bytes, start: int, depth: int) -> _DerElement:
    """Parse the DER element at offset ``start``. Nested elements must fill their parent's content exactly."""
    tag = data[start]
    length = data[start + 1]
    offset = start + 2
    if length >= 0x80:
        num_length_bytes = length - 0x80
        length = int.from_bytes(data[offset : offset + num_length_bytes])
        offset = offset + num_length_bytes
        if length < 0x80:
            raise ValueError("DER demands the shortest form of a length.")
    if offset + length > len(data) or depth > _MAX_DEPTH:
        raise ValueError("An element overruns its parent.")
    content = data[offset : offset + length]
    children = []
    child_offset = 0
    while tag & _CONSTRUCTED and child_offset < length:
        children.append(_parse_der_element(content, child_offset, depth + 1))
        child_offset = children[-1].end
    return _DerElement(tag, content, children, offset + length)


def _detect_der_format(fields: list[_DerElement]) -> str | None:
    tags = [field.tag for field in fields]
    int_values = [int.from_bytes(field.content) for field in fields]
    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, p, q = int_values[:6]
        return (
            "pkcs1"
            if version <= 1 and min(modulus, p, q) > 1 and modulus % (p * q) == 0
            else None
        )
    if tags == [_INTEGER] * 6:
        version, p, q = int_values[:3]
        return "dsa" if version == 0 and p > q > 1 and p % q == 1 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return (
            "pkcs8"
            if int_values[0] <= 1 and _algorithm_oid(fields[1]) and fields[2].content
            else None
        )
    if tags[:2] == [_INTEGER, _OCTETS]:
        return (
            "sec1"
            if int_values[0] == 1 and 20 <= len(fields[1].content) <= 72
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _algorithm_oid(fields[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "pkcs8_encrypted"
    return None


def _algorithm_oid(identifier: _DerElement) -> bytes:
    has_oid = identifier.children and identifier.children[0].tag == _OBJECT_ID
    return identifier.children[0].content if has_oid else b""


def _openssh_key_size(data: bytes) -> int:
    """Return the byte length of an OpenSSH key container.

    Its fields are the cipher, KDF name, KDF options, key count, that many public keys, and the private section.
    """

    def skip_fields(offset: int, num_fields: int) -> int:
        for _ in range(num_fields):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A field overruns the container.")
        return offset

    offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[offset : offset + 4])
    if num_keys == 0:
        raise ValueError("The container is empty.")
    return skip_fields(offset + 4, num_keys + 1)
