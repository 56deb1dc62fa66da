"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courselake.llm import queries
from courselake.llm.key_formats import is_private_key
from courselake.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm.samples import documents, make_edge_case_rows
from tests.support import assert_same_rows, read_rows, collect_rows


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *contents):
    body = b"".join(contents)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_algorithm_identifier(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)), encode_der(5))


def make_jwt(header, signature_size):
    parts = (header.encode(), b'{"sub":"nobody"}', random_bytes(signature_size))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_PRIVATE_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, random_bytes(size)) for size in range(60, 68)),
)
RSA_ALGORITHM = encode_algorithm_identifier("2a864886f70d010101")
KEYS = {
    "rsa": RSA_PRIVATE_KEY,
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04")),
    ),
    "wrapped": encode_der(
        0x30, encode_der(2, b"\0"), RSA_ALGORITHM, encode_der(4, RSA_PRIVATE_KEY)
    ),
    "encrypted": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(4, random_bytes(200)),
    ),
    "bundle": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_algorithm_identifier("2a864886f70d010701"),
        encode_der(0x30, encode_der(4, RSA_PRIVATE_KEY)),
    ),
    "ssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
    "pgp": b"\x95\x01\x00\x04"
    + random_bytes(255)
    + b"\xcd\x06nobody"
    + b"\xc2\xc0\x08"
    + random_bytes(200),
}
PUBLIC_KEY = encode_der(0x30, RSA_ALGORITHM, encode_der(3, random_bytes(140)))
ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"


def find_pattern_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        [
            match
            for match in re.finditer(assignment_pattern, text, re.A | re.I)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return [(PATTERN_KINDS[kind], start, end) for start, kind, end in spans]


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in PATTERN_KINDS
    ]


TEXT_FRAGMENTS = ["Token", "api_key", "ſecret", "=", ": ", '"', "𝒳"]
TEXT_FRAGMENTS += ["abc", "0123456789ab", "AKIA", "Z9" * 4]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [
        span for span in scan_text(text) if span[0] in PATTERN_KINDS
    ] == find_pattern_matches(text)


@pytest.mark.parametrize("name", KEYS)
def test_detects_private_keys_in_base64_and_hex(name):
    lines = textwrap.wrap(base64.b64encode(KEYS[name]).decode(), 64)
    base64_variants = [
        separator.join(lines) for separator in ("", "\n", "\r\n  ", "\\n", " ")
    ]
    for encoded_key in [*base64_variants, KEYS[name].hex(), KEYS[name].hex().upper()]:
        for text in (
            f"é𝒳 {encoded_key} and more",
            f"--BEGIN--\\n{encoded_key}\\n--END--",
        ):
            assert find_validated_secrets(text) == [("private_key", encoded_key)]


@pytest.mark.parametrize("name", KEYS)
def test_rejects_keys_with_inconsistent_lengths(name):
    key = KEYS[name]
    assert not any(map(is_private_key, [key[:-1], key + b"\0", key[:20] + key[21:]]))


def test_ignores_base64_that_is_not_a_secret():
    corrupt_wrapped_key = encode_der(
        0x30, encode_der(2, b"\0"), RSA_ALGORITHM, encode_der(4, RSA_PRIVATE_KEY[:-1])
    )
    for data in (
        PUBLIC_KEY,
        corrupt_wrapped_key,
        random_bytes(300),
        b"just some harmless words of prose",
    ):
        assert find_validated_secrets(base64.b64encode(data).decode()) == []


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=4))
def test_corrupt_keys_do_not_raise(key, offset, replacement):
    assert is_private_key(key[:offset] + replacement + key[offset + 2 :]) in (
        True,
        False,
    )
    assert not is_private_key(key[:offset])


def test_jwt_requires_valid_header_and_signature_length():
    token = make_jwt('{"alg":"HS256","typ":"JWT"}', 32)
    assert find_validated_secrets(f"Bearer {token}.") == [("signed_token", token)]
    for header, size in [
        ('{"alg":"HS256"}', 31),
        ('{"alg":"none"}', 32),
        ('{"alg":[]}', 32),
    ]:
        assert find_validated_secrets(make_jwt(header, size)) == []
    assert find_validated_secrets(make_jwt('{"alg":"HS256"', 32)) == []


def test_detects_secrets_in_nested_encodings():
    base64_secret = base64.b64encode(b"db password = made-up-value").decode()
    for encoded_secret in (base64_secret, base64_secret.encode().hex().upper()):
        assert find_validated_secrets(f"config: {encoded_secret}") == [
            ("encoded", encoded_secret)
        ]


def test_scans_and_redacts_edge_case_rows(spark):
    text_with_secrets = f"𝒳é token='{'0f' * 15}' {'word ' * 100_000}{ACCESS_KEY_ID}"
    docs = documents(
        spark,
        [*make_edge_case_rows(), (1, text_with_secrets), (None, text_with_secrets)],
    )
    actual = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in find_secrets(docs).collect()
    ]
    assert len(actual) == len(make_edge_case_rows()) + 2
    assert {doc_id: spans for doc_id, spans in actual if spans} == dict.fromkeys(
        [1, None], scan_text(text_with_secrets)
    )
    redacted_text = f"𝒳é token='[REDACTED]' {'word ' * 100_000}[REDACTED]"
    expected = documents(
        spark, [*make_edge_case_rows(), (1, redacted_text), (None, redacted_text)]
    )
    assert_same_rows(redact_secrets(docs), expected)
    assert scan_text(redacted_text) == []


def test_empty_table(spark):
    docs = documents(spark, [])
    assert collect_rows(find_secrets(docs)) == collect_rows(redact_secrets(docs)) == []


def test_sample_corpus(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = find_pattern_matches(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in PATTERN_KINDS
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append({"doc_id": row["doc_id"], **counts, "base_sha256": digest})
    assert_same_rows(queries.secret_spans(spark, sample_dir).drop("spans"), expected)
