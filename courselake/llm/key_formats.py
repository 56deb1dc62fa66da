"""Structural validation of private keys and signed tokens, to rule out false positives."""

import base64
import json

# DER tags, and the OID prefixes for password-based encryption
# (PKCS #5 and #12) and PKCS #7 content.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7_OID_PREFIX = bytes.fromhex("2a864886f70d0107")
_RSA_INTEGERS, _DSA_INTEGERS = 9, 6

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY = 5

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | dict.fromkeys(
    ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(64, 2049)
)


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. Raises ``ValueError`` if invalid."""
    text = text.rstrip("=")
    return base64.b64decode(text + "=" * (-len(text) % 4), b"-_", validate=True)


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one private key in DER, OpenSSH or OpenPGP format.

    All nested length fields must be consistent. Certificates and public keys are rejected.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(data)
        return _is_der_key(data) if data[0] == _SEQUENCE else _is_pgp_key(data)
    except (IndexError, ValueError):
        return False


def is_signed_token(token: str) -> bool:
    """Return whether the signature size is valid for the algorithm in the token's JSON header."""
    try:
        header, _, signature = (decode_base64(part) for part in token.split("."))
        return len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (KeyError, RecursionError, TypeError, ValueError):
        return False


def _parse_der_elements(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse all of ``data`` as consecutive DER elements and return ``(tag, content)`` pairs."""
    elements, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        size = data[offset + 1]
        offset = offset + 2
        if size >= 0x80:
            size_bytes = size - 0x80
            size = int.from_bytes(data[offset : offset + size_bytes])
            offset = offset + size_bytes
        if offset + size > len(data):
            raise ValueError("an element is longer than what holds it")
        elements.append((tag, data[offset : offset + size]))
        offset += size
    return elements


def _validate_der_nesting(data: memoryview) -> None:
    stack = [data]
    while stack:
        stack += [
            content
            for tag, content in _parse_der_elements(stack.pop())
            if tag & _CONSTRUCTED
        ]


def _extract_oid(sequence: memoryview) -> bytes:
    tag, content = _parse_der_elements(sequence)[0]
    return bytes(content) if tag == _IDENTIFIER else b""


def _is_der_key(data: bytes) -> bool:
    """Check for encrypted PKCS #8, plain PKCS #8, PKCS #12, SEC 1 and RSA/DSA, in that order."""
    ((_, body),) = _parse_der_elements(memoryview(data))
    _validate_der_nesting(body)
    tags, fields = zip(*_parse_der_elements(body))
    if tags == (_SEQUENCE, _OCTETS):
        return _extract_oid(fields[0]).startswith(_PBE_OID_PREFIXES)
    if tags[0] != _INTEGER:
        return False
    version = int.from_bytes(fields[0])
    if tags[1:3] == (_SEQUENCE, _OCTETS) and version <= 1:
        _validate_der_nesting(fields[2])
        return bool(_extract_oid(fields[1])) and len(fields[2]) > 0
    if tags[1] == _SEQUENCE and version == 3:
        return _extract_oid(fields[1]).startswith(_PKCS7_OID_PREFIX)
    if tags[1] == _OCTETS and version == 1:
        return len(fields[1]) >= 20
    return (
        version == 0
        and set(tags) == {_INTEGER}
        and len(tags) in (_RSA_INTEGERS, _DSA_INTEGERS)
    )


def _is_openssh_key(data: bytes) -> bool:
    """Check the layout: cipher, KDF, KDF options, a key count of 1, public key and private key."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(data)


def _is_pgp_key(data: bytes) -> bool:
    """Check for an OpenPGP packet sequence that starts with a secret key of a known version."""
    tag, start, end = _parse_pgp_packet(data, 0)
    if tag != _PGP_SECRET_KEY or data[start] not in (4, 5, 6) or end - start < 64:
        return False
    while end < len(data):
        _, _, end = _parse_pgp_packet(data, end)
    return end == len(data)


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, body start and body end of the packet at ``offset`` (RFC 9580)."""
    header = data[offset]
    length_byte = data[offset + 1]
    if header < 0x80:
        raise ValueError("not a packet")
    if header < 0xC0:
        start = offset + 1 + 2 ** (header & 3)
        return header >> 2 & 15, start, start + int.from_bytes(data[offset + 1 : start])
    if length_byte < 192:
        start, size = offset + 2, length_byte
    elif length_byte < 224:
        start = offset + 3
        size = (length_byte - 192) * 256 + data[offset + 2] + 192
    else:
        start = offset + 6
        size = int.from_bytes(data[offset + 2 : offset + 6])
    return header & 63, start, start + size
