"""Test paragraph deduplication against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from courselake.llm import queries
from courselake.llm.arrays import mix64
from courselake.llm.minhash import band_keys, cluster_units, tune_bands
from courselake.llm.paragraphs import deduplicate_paragraphs
from courselake.llm.phrases import Spans, select_minimizer_phrases
from tests.llm.samples import (
    find_connected_components,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import values


def are_similar(left, right):
    return len(left & right) / len(left | right) >= 0.8


def make_dedup_filter(passages):
    """Return a stateful predicate that keeps short passages and the first of each cluster."""
    shingles, seen_clusters = {}, set()
    for passage in passages:
        words = re.findall(r"[^\W_]+", passage.lower())
        if len(words) >= 12:
            shingles[passage] = {
                tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)
            }

    def are_near_duplicates(left, right):
        sizes = sorted([len(shingles[left]), len(shingles[right])])
        return sizes[0] > sizes[1] / 2 and are_similar(shingles[left], shingles[right])

    def should_keep(passage):
        is_first = (
            passage not in cluster_ids or cluster_ids[passage] not in seen_clusters
        )
        seen_clusters.add(cluster_ids.get(passage))
        return is_first

    cluster_ids = find_connected_components(shingles, are_near_duplicates)
    return should_keep


def brute_force_deduplicate(rows):
    """Return a Counter of (ID, deduplicated text) pairs, skipping null IDs."""
    texts = sorted(
        {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    )
    lines = {row: re.findall(r"[^\n]*\n|[^\n]+", row[1]) for row in texts}
    sentences = {
        line: re.split(r"(?<=[.!?] )", line) for row in texts for line in lines[row]
    }
    is_new_line = make_dedup_filter(sentences)
    is_new_sentence = make_dedup_filter(
        part for parts in sentences.values() for part in parts
    )

    def deduplicate_sentences(line):
        deduped_line = "".join(filter(is_new_sentence, sentences[line]))
        return (
            deduped_line.removesuffix("\n") + "\n"
            if line.endswith("\n")
            else deduped_line
        )

    deduped_texts = {
        row: "".join(map(deduplicate_sentences, filter(is_new_line, lines[row])))
        for row in texts
    }
    return Counter(
        (doc_id, deduped_texts[doc_id, text or ""])
        for doc_id, text in rows
        if doc_id is not None
    )


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99), (0.5, 0.9), (0.95, 0.999), (1, 0.99)]
)
def test_tuned_bands_reach_target_recall(threshold, recall):
    bands, rows_per_band = tune_bands(threshold, recall)
    assert 1 - (1 - threshold**rows_per_band) ** bands >= recall
    shingles = mix64(np.arange(600_000))
    starts = np.arange(3000) * 200
    unshared_count = round(100 * (1 - threshold))
    left_keys = band_keys(
        shingles, starts, starts + 200 - unshared_count, bands, rows_per_band
    )
    right_keys = band_keys(
        shingles, starts + unshared_count, starts + 200, bands, rows_per_band
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= recall - 3 * (
        (1 - recall) / 3000
    ) ** 0.5
    assert not (left_keys[1:] == right_keys[:-1]).any()


def test_clustering_oversized_bucket_matches_brute_force(spark):
    rng = random.Random(2)
    shingle_sets = [
        set(range(100)) - set(rng.sample(range(100), rng.randint(0, 30)))
        for _ in range(50)
    ]
    shingle_sets += [set(range(start, start + 100)) for start in range(200, 290, 10)]
    shingle_sets += [
        set(range(60)) | set(range(1000 * n, 1000 * n + 40)) for n in range(1, 20)
    ]
    members = [(1, unit, len(shingle_sets)) for unit in range(len(shingle_sets))]
    actual = cluster_units(
        spark.createDataFrame(members, "bucket long, unit long, size long"),
        spark.createDataFrame(
            enumerate(map(list, shingle_sets)), "unit long, shingles array<long>"
        ),
        threshold=0.8,
        tile_units=8,
    )
    expected = find_connected_components(
        range(len(shingle_sets)),
        lambda left, right: are_similar(shingle_sets[left], shingle_sets[right]),
    )
    assert {unit: unit for unit in expected} | dict(values(actual)) == expected


def test_deduplication_matches_brute_force(spark):
    passage = (
        f"{generate_text('a', 30)}. {generate_text('b', 25)}! {generate_text('c', 4)}."
    )
    rows = [
        (n, f"{generate_text(n, 40)} {passage} {generate_text(-n, 30)}.\nShort line.\n")
        for n in range(1, 20)
    ]
    rows += [
        (
            100 + n,
            f"{apply_random_edits(generate_text('d', 300), n % 3, n)}\n{generate_text(n, 5)}",
        )
        for n in range(25)
    ]
    line = generate_text("e", 20)
    rows += [(200, f"{line}\n\n{line.upper()}\n{generate_text('f', 15)}. {line}\n")]
    rows += [
        (201, apply_random_edits(generate_text("d", 300), 60)),
        *make_edge_case_rows(),
    ]
    actual = deduplicate_paragraphs(documents(spark, rows), tile_units=8).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == brute_force_deduplicate(
        rows
    )
    canonical_doc_ids = {
        row.doc_id: [span.kept_in for span in row.removed] for row in actual
    }
    assert [canonical_doc_ids[doc_id] for doc_id in (1, 2, 101, 200, 201)] == [
        [],
        [1],
        [100],
        [200, 200],
        [],
    ]


def test_duplicate_spans_share_minimizer_phrase():
    texts = [
        f"{generate_text(-n, n % 7)} {generate_text(f's{n // 2}', 48)} {generate_text(n, n % 5)}"
        for n in range(200)
    ]
    texts += ["", generate_text("short", 47), "again " * 5000]
    empty_spans = Spans(*np.zeros((3, 0), np.int64))
    phrases, _ = select_minimizer_phrases(pa.array(texts), empty_spans, 48, 12)
    phrases_by_row = [[] for _ in texts]
    for row, start, end in zip(*phrases):
        phrases_by_row[row].append(texts[row].encode()[start:end])
    assert all(
        set(phrases_by_row[n]) & set(phrases_by_row[n + 1]) for n in range(0, 200, 2)
    )
    assert phrases_by_row[200:] == [[], [], [b" ".join([b"again"] * (5000 - 48 + 12))]]
    assert not len(select_minimizer_phrases(pa.array([""]), empty_spans, 48, 12)[1])


def test_removes_entire_duplicate_passage(spark, as_if_large):
    sentence = f"{generate_text('b', 25)}. "
    line = f"{generate_text('d', 14)}\n"
    passage = f"{generate_text('a', 7)}. {sentence}{generate_text('c', 6)}!\n{line}{generate_text('e', 4)}. {generate_text('f', 6)}"
    short_sentences = " ".join(
        f"{generate_text(f'g{n}', 3)} éléphant." for n in range(100)
    )
    cases = {
        1: (
            f"{generate_text(1, 40)} one {passage} first {generate_text(-1, 40)}",
            None,
        ),
        2: (
            f"{generate_text(2, 40)} two {passage} second",
            f"{generate_text(2, 40)} two second",
        ),
        3: (passage, ""),
        4: (
            f"{generate_text(4, 40)} four {passage}\nNext line",
            f"{generate_text(4, 40)} four \nNext line",
        ),
        5: (
            f"{generate_text(5, 10)}. {sentence}{generate_text('c', 4)} x",
            f"{generate_text(5, 10)}. {generate_text('c', 4)} x",
        ),
        6: (f"{generate_text(6, 40)} six {short_sentences}", None),
        7: (
            f"{generate_text(7, 200)} seven {short_sentences}",
            f"{generate_text(7, 200)} seven ",
        ),
        8: (
            f"{generate_text(8, 70)} eight {generate_text('h', 48)} early {generate_text(-8, 70)}",
            None,
        ),
        9: (
            f"{generate_text(9, 33)} nine {generate_text('h', 48)} late",
            f"{generate_text(9, 33)} nine late",
        ),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()] * 2
    expected_texts = {
        doc_id: text if deduped is None else deduped
        for doc_id, (text, deduped) in cases.items()
    }
    expected = Counter(
        (doc_id, expected_texts[doc_id]) for doc_id, _ in rows
    ) + brute_force_deduplicate(make_edge_case_rows())
    docs = documents(spark, rows + make_edge_case_rows())
    actual = deduplicate_paragraphs(docs, margin_bytes=512).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == expected
    for row in actual:
        assert all(
            span.end <= next_span.start for span, next_span in pairwise(row.removed)
        )


def test_removes_all_copies_of_passage_from_later_documents(spark):
    passage = generate_text("pasted", 55)
    repetitive_text = "again and " * 200

    def interleave_with_filler(doc_id, snippet):
        return snippet.join(
            f"a{doc_id}x{n} {generate_text(f'{doc_id} {n}', 60)} b{doc_id}x{n} "
            for n in range(4)
        )

    original_rows = [
        (1, interleave_with_filler(1, f"{passage} ")),
        (3, interleave_with_filler(3, repetitive_text)),
    ]
    rows = [
        *original_rows,
        (2, interleave_with_filler(2, f"{passage} ")),
        (4, interleave_with_filler(4, repetitive_text)),
    ]
    deduped_df = deduplicate_paragraphs(documents(spark, rows), margin_bytes=512)
    actual = dict(values(deduped_df, "doc_id", "text"))
    assert [(doc_id, actual[doc_id]) for doc_id, _ in original_rows] == original_rows
    assert actual[2] == interleave_with_filler(2, "")
    assert "again and " * 24 not in actual[4]
    assert (
        re.sub(r"\b(again|and) ", "", actual[4]).split()
        == interleave_with_filler(4, "").split()
    )


def test_removes_duplicate_short_lines(spark, tmp_path):
    lines = "".join(f"{generate_text(f'line {size}', size)}\n" for size in range(1, 12))
    nine_word_line = generate_text("line 9", 9)
    passage = f"{generate_text('a', 6)}\nMenu\n{generate_text('b', 20)}\nTop\n{generate_text('c', 6)}"
    cases = {
        1: (f"{lines}Menu\nTop\nread more\n\n---\n", None),
        2: (
            f"{generate_text(2, 30)}\n{lines.upper()}\n---\n",
            f"{generate_text(2, 30)}\n\n---\n",
        ),
        3: ("Read more!", ""),
        4: (f"more read\nread\n{nine_word_line}. And more\n", None),
        5: (f"{nine_word_line} too\nown line\nown line\n", "own line\n"),
        6: (f"six {passage} early", re.sub("Menu\n|Top\n", "", f"six {passage} early")),
        7: (f"seven {passage} late", "seven late"),
    }
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = dict(
        values(queries.deduplicated_paragraphs(spark, str(tmp_path)), "doc_id", "text")
    )
    assert actual == {
        doc_id: text if deduped is None else deduped
        for doc_id, (text, deduped) in cases.items()
    }


@pytest.mark.parametrize("rows, margin_bytes", [([], 0), ([], 512), ([(1, None)], 0)])
def test_handles_empty_inputs(spark, rows, margin_bytes):
    deduped_df = deduplicate_paragraphs(
        documents(spark, rows), margin_bytes=margin_bytes
    )
    assert list(map(tuple, deduped_df.collect())) == [(1, "", [])] * len(rows)
