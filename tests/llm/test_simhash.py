"""Test SimHash fingerprints, the trie join and clustering against brute-force results."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from courselake.llm import queries, simhash
from courselake.llm.components import EDGE_SCHEMA, find_components
from tests.llm.samples import (
    find_connected_components,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, values


def compute_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_cluster(rows, max_distance=2):
    roots = find_connected_components(
        set(rows), lambda a, b: (a[1] ^ b[1]).bit_count() <= max_distance
    )
    return Counter(
        (doc_id, fingerprint, roots[doc_id, fingerprint][0])
        for doc_id, fingerprint in rows
    )


SPARSE_FINGERPRINTS = st.sets(st.sampled_from([0, 1, 2, 31, 32, 62, 63])).map(
    lambda s: sum(1 << b for b in s)
)


@settings(deadline=None)
@given(
    st.sets(SPARSE_FINGERPRINTS, max_size=30),
    st.sets(SPARSE_FINGERPRINTS, max_size=5),
    st.integers(0, 3),
)
def test_trie_join_returns_each_pair_within_distance_once(
    first_bucket, second_bucket, max_distance
):
    fingerprints = sorted(first_bucket) + sorted(second_bucket)
    offsets = np.array([0, len(first_bucket), len(fingerprints)])
    pair_batches = simhash.trie_self_join(
        np.array(fingerprints, np.uint64), offsets, max_distance
    )
    assert sorted(
        pair
        for left_indices, right_indices in pair_batches
        for pair in zip(left_indices, right_indices)
    ) == [
        (left, right)
        for left in range(len(fingerprints))
        for right in range(
            left + 1,
            len(first_bucket) if left < len(first_bucket) else len(fingerprints),
        )
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]


def test_connected_components_span_partitions(spark):
    rng = random.Random(4)
    edges = {tuple(rng.sample(range(-40, 40), 2)) for _ in range(60)}
    components_df = find_components(
        spark.createDataFrame(sorted(edges), EDGE_SCHEMA), links_per_task=10
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(values(components_df)) == find_connected_components(
        nodes, lambda a, b: {(a, b), (b, a)} & edges
    )


def test_splitting_skewed_buckets_preserves_clusters(spark):
    rng = random.Random(1)
    skewed_fingerprints = {
        sum(1 << bit for bit in rng.sample(range(63), 2)) for _ in range(60)
    }
    chain = [(1 << 63) - (1 << bit) for bit in range(0, 30, 2)]
    rows = list(
        enumerate(
            [*skewed_fingerprints, *chain, *(rng.getrandbits(63) for _ in range(50))]
        )
    )
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    buckets_df = simhash._assign_buckets(fingerprints_df.select("fingerprint"), 2, 16)
    assert max(values(buckets_df.groupBy("bucket").count(), "count")) <= 16
    expected = sorted(row[1:] for row in brute_force_cluster(rows))
    assert (
        values(simhash.cluster_fingerprints(fingerprints_df, 2, bucket_rows=16))
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark, as_if_large):
    rows = [
        (doc_id, apply_random_edits(generate_text("original", 700), doc_id % 9, doc_id))
        for doc_id in range(90)
    ]
    rows += [
        (100, "One"),
        (101, "oNE\n"),
        (102, "É two"),
        (103, "é\ttwo"),
        *make_edge_case_rows(),
    ]
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    fingerprint_rows = [
        (doc_id, compute_simhash(text)) for doc_id, text in rows if doc_id is not None
    ]
    actual_unsigned = Counter(
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    )
    assert actual_unsigned == brute_force_cluster(fingerprint_rows)
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    expected_rows = [(1, text), (3, None), (5, other_text), (None, text), (None, text)]
    docs = documents(
        spark, [*expected_rows, (1, text), (2, text.replace(" ", "\n")), (4, " ")]
    )
    assert_same_rows(
        simhash.drop_near_duplicates(docs), documents(spark, expected_rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_deduplication_handles_empty_and_single_row_input(spark, rows):
    assert simhash.drop_near_duplicates(documents(spark, rows)).count() == len(rows)


def test_sample_corpus(spark, sample_dir):
    rows = [
        (r["doc_id"], compute_simhash(r["text"]))
        for r in read_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in sorted(brute_force_cluster(rows))
    ]
    assert values(queries.near_duplicates(spark, sample_dir)) == expected
