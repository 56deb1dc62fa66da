"""Test benchmark contamination detection against a reference edit distance implementation."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courselake.llm import queries
from courselake.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_contamination,
    estimate_repetitions,
)
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, values


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def min_edit_distance(item, words, match_substring=True):
    row = [0] * (len(words) + 1) if match_substring else list(range(len(words) + 1))
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(words):
            row.append(
                min(
                    prev_row[pos] + (word != item_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


@given(
    st.lists(st.integers(0, 3), max_size=8), st.lists(st.integers(0, 3), max_size=20)
)
def test_closest_passage_minimises_edit_distance(item, words):
    edits, end, start = find_closest_passage(np.array(item), np.array(words))
    assert (
        edits
        == min_edit_distance(item, words)
        == min_edit_distance(item, words[start:end], False)
    )


def test_repetitions_increase_with_edits_and_recall():
    assert estimate_repetitions(0.99, 40, 1) < estimate_repetitions(0.99, 40, 10)
    assert estimate_repetitions(0.5, 40, 10) < estimate_repetitions(0.99, 40, 10)


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_detects_edited_items_at_target_recall(spark, block_bytes):
    items = [
        generate_text(f"item {size}", size) for size in (8, 12, 20, 33, 48, 63, 64, 150)
    ]
    rows, expected = [], set()
    for doc_id in range(480):
        item_id = doc_id % len(items)
        edit_ratio = (0, 0.1, 0.25, 0.25, 0.25, 0.5)[doc_id // 80]
        item = items[item_id].split()
        passage = apply_random_edits(
            items[item_id], int(edit_ratio * len(item)), doc_id
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 3 * 9)} {passage} {generate_text(-doc_id, doc_id % 5 * 7)}",
            )
        )
        if (edits := min_edit_distance(item, rows[-1][1].split())) <= len(item) // 4:
            expected.add((doc_id, item_id, edits))
    docs = documents(spark, rows)
    items = benchmark(spark, list(enumerate(items)))
    actual = find_contamination(docs, items, block_bytes=block_bytes)
    actual = set(values(actual, "doc_id", "item_id", "edits"))
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(actual) >= 0.99 * len(expected)


@pytest.mark.parametrize(
    "share, sizes", [(0.25, (8, 9, 20, 48, 63, 64, 150)), (0.49, (8, 9))]
)
def test_detects_all_items_with_clustered_edits_within_limit(spark, share, sizes):
    items = [generate_text(f"item {size}", size) for size in sizes]
    rows, expected = [], set()
    # Delete, insert or substitute words in synthetic items, at the edit limit and one above it.
    for item_id, item in enumerate(map(str.split, items)):
        max_edits = int(share * len(item))
        for run_length in (max_edits, max_edits + 1):
            passages = [
                item[:pos] + item[pos + run_length :]
                for pos in (0, 2, run_length, len(item) - run_length)
            ]
            passages.append(item[:3] + ["x"] * run_length + item[3:])
            passages.append(
                [
                    "x" if n % 2 and n < 2 * run_length else word
                    for n, word in enumerate(item)
                ]
            )
            for passage, padding in product(passages, (0, 30)):
                doc_id = len(rows)
                rows.append(
                    (
                        doc_id,
                        " ".join(
                            [
                                generate_text(doc_id, padding),
                                *passage,
                                generate_text(-doc_id, padding),
                            ]
                        ),
                    )
                )
                if (edits := min_edit_distance(item, rows[-1][1].split())) <= max_edits:
                    expected.add((doc_id, item_id, edits))
    docs = documents(spark, rows)
    items = benchmark(spark, list(enumerate(items)))
    actual = find_contamination(docs, items, max_edit_share=share)
    actual = set(values(actual, "doc_id", "item_id", "edits"))
    assert len(actual) == len(expected) and actual == expected
    clean_df = drop_contaminated(docs, items, max_edit_share=share)
    assert set(values(clean_df, "doc_id")) == set(dict(rows)) - {
        doc_id for doc_id, _, _ in expected
    }


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text("item", 30)
    items = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "ba")]
    )
    contaminated_rows = [
        (1, f"{generate_text('long', 100_000)} {item}"),
        (None, "“" + item.upper().replace(" ", "”,\n“")),
    ]
    split_item_rows = [
        (2, " ".join(item.split()[:15])),
        (3, " ".join(item.split()[15:])),
    ]
    docs = documents(
        spark, make_edge_case_rows() + contaminated_rows + split_item_rows, partitions=1
    )
    assert values(find_contamination(docs, items)) == [
        (None, None, 30, 0, 0, 30),
        (None, 1, 30, 0, 0, 30),
        (1, None, 30, 0, 100_000, 100_030),
        (1, 1, 30, 0, 100_000, 100_030),
    ]
    assert_same_rows(
        drop_contaminated(docs, items),
        documents(spark, make_edge_case_rows() + split_item_rows),
    )


def test_handles_empty_inputs(spark):
    items = benchmark(spark, [(1, generate_text(1, 20))])
    assert drop_contaminated(documents(spark, []), items).count() == 0
    assert drop_contaminated(documents(spark, [(1, None)]), items).count() == 1
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 20))]), items.limit(0)
        ).count()
        == 1
    )


def test_detects_verbatim_items_in_sample_corpus(spark, sample_dir):
    exact_matches = {
        (row["doc_id"], item["item_id"])
        for row in read_rows(sample_dir, "documents")
        for item in read_rows(sample_dir, "benchmark")
        if item["text"] in row["text"]
    }
    actual = set(
        values(queries.benchmark_contamination(spark, sample_dir), "doc_id", "item_id")
    )
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )
