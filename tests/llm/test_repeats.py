"""Test the run-length index and substring deduplication against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from courselake.llm import queries, repeats
from courselake.llm.arrays import lengths_to_offsets
from courselake.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_rows

BYTES = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=60).map(bytes)


def build_index(texts):
    lengths = np.array([len(text) for text in texts], int)
    return RunLengthIndex(
        np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(lengths)
    )


def brute_force_remove_repeats(rows, min_bytes):
    """Yield (ID, size in bytes, removed spans, remaining bytes) for each row with a non-null ID."""
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    seen_windows = set()
    for doc_id, group in groupby(texts, lambda row: row[0]):
        doc_windows = set()
        for _, text in group:
            duplicate_mask = bytearray(len(text))
            for start in range(len(text) - min_bytes + 1):
                doc_windows.add(window := text[start : start + min_bytes])
                if window in seen_windows:
                    duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
            yield doc_id, len(text), spans, bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            )
        seen_windows |= doc_windows


def results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@given(BYTES)
def test_suffixes_are_sorted(text):
    symbols = [byte + 1 for byte in text] + [0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.uint16)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(BYTES, max_size=4), BYTES, st.integers(1, 9))
@example([b"a"], b"aa", 2)
@example([b"\0\0"], b"\0", 2)
def test_matching_statistics_return_longest_match_lengths(texts, pattern, max_length):
    expected = [
        max(
            size
            for size in range(min(max_length, len(pattern) - start) + 1)
            if any(pattern[start : start + size] in text for text in [b"", *texts])
        )
        for start in range(len(pattern))
    ]
    actual = build_index(texts).matching_statistics(
        np.frombuffer(pattern, np.uint8), max_length
    )
    assert actual.tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    text = generate_text(1, 300).encode()
    assert build_index([text] * 50).run_count <= build_index([text]).run_count + 5


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 17, "block_bytes": 20_000, "holders_per_slice": 2},
    ],
)
def test_deduplication_matches_brute_force(spark, options):
    rng = random.Random(3)
    passage = generate_text("passage", 25)
    original = generate_text("original", 200)
    rows = [
        (n, f"{generate_text(n % 7, n % 5)} {passage}{generate_text(n % 11, 9)}")
        for n in range(60)
    ]
    rows += [(100 + n, apply_random_edits(original, n % 6, n % 9)) for n in range(30)]
    rows += [(200 + n, "".join(rng.choices("ab", [9, 1], k=400))) for n in range(12)]
    rows += [(300, "é" * 25), (301, "é" * 24), (302, "xé" + "é" * 30)]
    rows += [(9002, generate_text("another", 40)), *make_edge_case_rows()]
    deduped_df = repeats.deduplicate_substrings(documents(spark, rows), **options)
    assert results(deduped_df) == Counter(
        brute_force_remove_repeats(rows, options["min_bytes"])
    )


def test_index_alone_detects_duplicates(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_has_earlier_holder", lambda windows, ids: ids != ids)
    text = generate_text(1, 100)
    deduped_df = repeats.deduplicate_substrings(
        documents(spark, [(1, text), (2, text)])
    )
    assert {row.doc_id: len(row.kept) for row in deduped_df.collect()} == {
        1: len(text.encode()),
        2: 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_inputs(spark, rows):
    deduped_df = repeats.deduplicate_substrings(documents(spark, rows))
    assert results(deduped_df) == Counter(brute_force_remove_repeats(rows, 50))


def test_deduplication_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_remove_repeats(rows, 50)
    ]
    assert (
        sorted(map(tuple, queries.deduplicated_substrings(spark, sample_dir).collect()))
        == expected
    )
