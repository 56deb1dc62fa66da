"""Near-duplicate detection using SimHash and a binary trie self-join.

Fingerprints are deduplicated before the join, so exact duplicates cost a single entry. They are
bucketed so that every pair within the Hamming distance threshold shares a bucket. Each bucket is
self-joined as a trie and emits a spanning forest of its matches rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import numbers, map_text_column, rebatch_by_key
from courselake.llm.components import EDGE_SCHEMA, find_components, build_star_edges
from courselake.llm.corpus import select_texts_with_id, checkpoint
from courselake.llm.words import space_terminated_bytes
from courselake.operators.joins import lookup_join
from courselake.operators.ranking import top_n_per_group
from courselake.operators.relational import union_all
from courselake.operators.sizing import repartition_small_input

_SEED = 42
_NODE_PAIRS_PER_STEP = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the space-joined shingles, including duplicates. Text with
    fewer than ``shingle_words`` words forms one shingle. Null or blank text hashes to zero.
    """
    return map_text_column(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 2**16,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the minimum id in the connected component. Texts without words are duplicates of each other.
    Rows with a null id are dropped; rows with duplicate ids are all returned. ``bucket_rows``
    limits the size of each trie and does not affect the result.
    """
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = checkpoint(
        repartition_small_input(select_texts_with_id(docs)).select(
            "doc_id", fingerprint_col
        )
    )
    return lookup_join(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance, bucket_rows),
        ["fingerprint"],
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept, with ties broken by text in ascending order. All rows
    with a null id are kept.
    """
    representatives = near_duplicate_groups(docs, **options).filter(
        "doc_id = component_id"
    )
    candidates = docs.select("doc_id", F.struct("*").alias("row")).join(
        representatives, "doc_id", "semi"
    )
    deduplicated = top_n_per_group(candidates, ["doc_id"], ["row.text"], 1).select(
        "row.*"
    )
    return deduplicated.union(docs.filter(F.isnull("doc_id")))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to a ``component_id``, its cluster's minimum ``doc_id``."""
    if not 0 <= max_distance < 63:
        raise ValueError("max_distance must be from 0 to 62")
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = checkpoint(
        _assign_buckets(
            distinct.select("fingerprint"),
            max_distance,
            max(bucket_rows, 2**max_distance),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_spanning_edges, max_distance), EDGE_SCHEMA)
    )
    roots = find_components(edges).withColumnRenamed("node", "fingerprint")
    connected = checkpoint(distinct.join(roots, "fingerprint"))
    component_ids = connected.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = lookup_join(connected, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    min_component_id = F.min("component_id").alias("component_id")
    return checkpoint(
        labeled.union(distinct).groupBy("fingerprint").agg(min_component_id)
    )


def trie_self_join(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within Hamming distance ``max_distance`` in each bucket.

    ``offsets`` delimits buckets of sorted, distinct values. A trie node is the range of values
    sharing a prefix. Node pairs are traversed from the root. Their distance grows by one wherever
    they take different branches, and they are pruned once it exceeds ``max_distance``.
    """
    cumulative_ones = np.zeros((64, len(values) + 1), np.int32)
    for bit in range(64):
        np.cumsum((values >> bit).astype(np.int32) & 1, out=cumulative_ones[bit, 1:])
    roots = np.stack(
        [offsets[:-1], offsets[1:]] * 2 + [np.zeros(len(offsets) - 1, np.int64)]
    )
    stack = [(63, roots[:, np.diff(offsets) > 1])]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _NODE_PAIRS_PER_STEP:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        left_start, left_end, right_start, right_end, mismatches = pairs
        left_split = (
            left_end - cumulative_ones[bit, left_end] + cumulative_ones[bit, left_start]
        )
        right_split = (
            right_end
            - cumulative_ones[bit, right_end]
            + cumulative_ones[bit, right_start]
        )
        pairs = np.hstack(
            [
                [left_start, left_split, right_start, right_split, mismatches],
                [left_split, left_end, right_split, right_end, mismatches],
                [left_start, left_split, right_split, right_end, mismatches + 1],
                [left_split, left_end, right_start, right_split, mismatches + 1],
            ]
        )
        left_start, left_end, right_start, right_end, mismatches = pairs
        pair_counts = (
            (left_end - left_start)
            * (right_end - right_start)
            * (mismatches <= max_distance)
        )
        # Deduplicate symmetric pairs so that only one of (a, b) and (b, a) is traversed.
        pair_counts *= left_start <= right_start
        leaves = np.flatnonzero((pair_counts == 1) & (left_start < right_start))
        distances = np.bitwise_count(
            values[left_start[leaves]] ^ values[right_start[leaves]]
        )
        matches = leaves[distances <= max_distance]
        yield left_start[matches], right_start[matches]
        if (pair_counts > 1).any():
            stack.append((bit - 1, pairs[:, pair_counts > 1]))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = space_terminated_bytes(pc.ascii_lower(texts))
    keep_mask = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    starts, ends = arrays.find_true_spans(keep_mask)
    data = data.copy()
    data[ends], keep_mask[ends] = ord(" "), True
    normalized = data[keep_mask].tobytes()
    byte_offsets = arrays.lengths_to_offsets(ends - starts + 1)

    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(word_offsets[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
    )
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(normalized[start:end], _SEED) for start, end in spans])

    # Building byte histograms per text is much cheaper than counting bits directly.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ bit_table
        for byte in np.frombuffer(hashes, np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1
    )
    return pa.array(majority_bits.view(">i8").ravel().astype(np.int64))


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Assign fingerprints to size-limited buckets so that every near-duplicate pair shares one.

    The bits are split into ``max_distance + 1`` bands. By the pigeonhole principle, a pair within
    ``max_distance`` matches on at least one band. Oversized buckets are split again in the same
    way on the remaining bits.
    """
    pending, masks, buckets = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        entries = (
            (F.lit(mask).cast("long"), F.lit(_split_mask(mask, max_distance + 1)))
            for mask in masks
        )
        child_masks = F.create_map(*(item for entry in entries for item in entry))[
            F.col("mask")
        ]
        banded = pending.select("fingerprint", F.explode(child_masks).alias("mask"))
        bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        banded = (checkpoint(banded.distinct()) if buckets else banded).withColumn(
            "bucket", bucket
        )
        oversized = checkpoint(
            banded.groupBy("mask", "bucket")
            .count()
            .filter(F.col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            return union_all([*buckets, banded]).drop("mask")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        buckets.append(
            lookup_join(banded, oversized.select("bucket"), ["bucket"], "anti")
        )
        pending = lookup_join(banded, oversized.select("bucket"), ["bucket"], "semi")


def _split_mask(mask: int, band_count: int) -> np.ndarray:
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    masks = [
        mask % 2**64 + sum(unset_bits[band::band_count]) for band in range(band_count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = numbers(batch["bucket"])
        fingerprints = numbers(batch["fingerprint"])
        fingerprints = fingerprints[np.lexsort((fingerprints.view(np.uint64), buckets))]
        distinct_indices, _ = arrays.runs(buckets, fingerprints)
        fingerprints = fingerprints[distinct_indices]
        roots = np.arange(len(distinct_indices))
        offsets = arrays.lengths_to_offsets(arrays.runs(buckets[distinct_indices])[1])
        for left, right in trie_self_join(
            fingerprints.view(np.uint64), offsets, max_distance
        ):
            arrays.union_sets(roots, left, right)
        yield build_star_edges(fingerprints, roots)
