"""Secret detection and redaction.

Three kinds are detected by regex alone: ``assign`` (a password, secret, token or API key
with its value), ``access`` (a cloud access key id) and ``hex`` (a long lowercase hex string).
Three more are reported only after a candidate has been decoded and parsed: ``private_key``,
``signed_token`` and ``encoded`` (base64- or hex-encoded text that contains a secret).

Rows are scanned independently, so null and duplicate ids need no special handling. Null text
yields no secrets.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm.batches import numbers, map_text_column
from courselake.llm.corpus import select_texts
from courselake.llm.key_formats import decode_base64, is_private_key, is_signed_token

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded")

Span = tuple[str, int, int]

# Each kind maps to a regex that captures the secret and the secret's minimum length.
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_PATTERNS = {
    "assign": (
        re.compile(rf"""{_SECRET_NAME}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
# Any text with a detectable secret also matches this, so Arrow can prefilter whole batches.
_PREFILTER_PATTERN = rf"{_SECRET_NAME}|AKIA|[A-Za-z0-9+/_-]{{24}}"

_LINE_BREAK = r"(?:\s|\\[rn])++"
_WRAPPED_BLOCK = re.compile(
    r"(?:(?<![A-Za-z0-9+/\\])|(?<=\\n))"
    rf"([A-Za-z0-9+/]{{40,}}+(?:{_LINE_BREAK}[A-Za-z0-9+/]{{40,}}+)*+={{0,2}})"
    rf"(?:{_LINE_BREAK}[A-Za-z0-9+/]++={{0,2}})?"
)
_ENCODED_RUN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_TOKEN = re.compile(r"e(?<![\w-]e)[wy][\w-]++\.[\w-]*+\.[\w-]++", re.A)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` structs.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then in
    ``KINDS`` order. Spans of different kinds may overlap.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row in np.flatnonzero(_matches_prefilter(texts)):
            spans_by_row[row] = scan_text(texts[row].as_py())
        return pa.array(spans_by_row, pa.list_(span_type))

    secrets = map_text_column(
        scan_batch, "array<struct<kind: string, start: long, end: long>>", F.col("text")
    )
    return select_texts(docs).select("doc_id", secrets.alias("secrets"))


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each secret with ``placeholder``, preserving all rows and columns.

    Overlapping secrets share one placeholder. For assignments, only the value is redacted. Null
    text stays null. If present, ``n_chars`` is adjusted by the change in length.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row in np.flatnonzero(_matches_prefilter(texts)):
            text = texts[row].as_py()
            if spans := scan_text(text, with_names=False):
                redacted[row] = placeholder.join(_split_around_spans(text, spans))
        return pa.array(redacted, pa.string())

    redacted_text = F.coalesce(
        map_text_column(redact_batch, "string", F.col("text")), "text"
    )
    updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.col("n_chars") + F.zeroifnull(
            F.length(redacted_text) - F.length("text")
        )
    return docs.withColumns(updates)


def scan_text(text: str, with_names: bool = True) -> list[Span]:
    """Return the secret spans in ``text``. Assignment spans include the name if ``with_names``."""
    spans = [
        (kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*spans, *_find_validated_spans(text)],
        key=lambda span: (span[1], KINDS.index(span[0])),
    )


def _matches_prefilter(texts: pa.Array) -> np.ndarray:
    return numbers(pc.match_substring_regex(texts, _PREFILTER_PATTERN))


def _find_validated_spans(text: str) -> Iterator[Span]:
    """Yield structurally valid candidates, skipping any that start inside a span already found."""
    candidates = {match.span() for match in _ENCODED_RUN.finditer(text)}
    if not candidates:
        return
    candidates.update(match.span() for match in _TOKEN.finditer(text))
    # Try each block with and without its short last line, which may just be the next word of prose.
    candidates.update(
        match.span(group) for match in _WRAPPED_BLOCK.finditer(text) for group in (0, 1)
    )
    last_end = 0
    for start, end in sorted(candidates, key=lambda span: (span[0], -span[1])):
        if start >= last_end and (
            kind := _classify_candidate(re.sub(_LINE_BREAK, "", text[start:end]))
        ):
            last_end = end
            yield kind, start, end


def _classify_candidate(candidate: str) -> str | None:
    if "." in candidate:
        return "signed_token" if is_signed_token(candidate) else None
    try:
        digits = candidate.removeprefix("0x")
        is_hex = re.fullmatch("[0-9A-Fa-f]+", digits)
        decoded = bytes.fromhex(digits) if is_hex else decode_base64(candidate)
        if is_private_key(decoded):
            return "private_key"
        return "encoded" if scan_text(decoded.decode()) else None
    except ValueError:
        return None


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings before, between and after ``spans``, which must be sorted by start."""
    yield text[: spans[0][1]]
    max_end = spans[0][2]
    for _, start, end in spans:
        if start > max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]
