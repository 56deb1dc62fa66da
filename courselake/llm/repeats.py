"""Exact substring deduplication across documents using sharded run-length indexes.

No single index covers the whole corpus. Each text window selects an *anchor*, a content-defined
substring, so identical windows have identical anchors. When several documents share an anchor,
the surrounding segment is a *source* in the earliest document and a *target* in the others. Each
shard indexes the sources of a subset of documents and streams their targets against that index,
so every match is a duplicate of an earlier document. The few unmatched windows at match
boundaries may still duplicate each other and are compared directly.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import (
    PACKET_SCHEMA,
    binary_column,
    binary_to_numpy,
    chunk_batches,
    list_column,
    numbers,
    pack_records,
    unpack_records,
)
from courselake.llm.corpus import select_texts_with_id, total_text_bytes
from courselake.llm.run_length_index import RunLengthIndex
from courselake.operators.sizing import get_shuffle_partitions

_ANCHOR = np.dtype(
    [("hash", "<u8"), ("first_doc", "<i8"), ("holders", "<u4"), ("block", "<u4")]
)
_STRETCHES = (
    "shard long, is_source boolean, is_sliced boolean, doc_id long, block long, start long, "
    "text binary"
)
_FINDINGS = "block long, start long, end long, doc_id long, undecided binary"
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_SEED_BYTES = 7
_WINDOWS_PER_STEP = 2**15
_BLOCKS_PER_BUCKET = 4


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 2**21,
    holders_per_slice: int = 1024,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a lower id.

    Texts are compared as UTF-8 bytes against the original input, not the deduplicated output.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans, end-exclusive) and ``kept``,
    which is binary because a span may end inside a multi-byte character.

    Nothing is removed from null or short texts. Rows with a null id are dropped. Rows sharing an
    id are all returned and are not deduplicated against each other. Task memory scales with
    ``block_bytes`` or the longest text. Anchors found in more than about ``holders_per_slice``
    documents are salted across shards to limit skew. Neither setting affects the result.
    """
    if min_bytes <= _SEED_BYTES:
        raise ValueError(f"min_bytes must be over {_SEED_BYTES}")
    texts = select_texts_with_id(docs)
    n_blocks = total_text_bytes(texts) // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")
    blocks = (
        texts.select(block, "doc_id", F.col("text").cast("binary"))
        .repartition(get_shuffle_partitions(texts), "block")
        .groupBy("block")
    )
    n_buckets = n_blocks // _BLOCKS_PER_BUCKET + 1
    anchors = blocks.applyInArrow(
        lambda rows: _list_anchors(rows, min_bytes, n_buckets), PACKET_SCHEMA
    )
    shared_anchors = anchors.groupBy("target").applyInArrow(
        _find_shared_anchors, PACKET_SCHEMA
    )
    segments = blocks.cogroup(shared_anchors.groupBy("target")).applyInArrow(
        lambda rows, packets: _extract_segments(
            rows, packets, min_bytes, n_blocks, holders_per_slice
        ),
        _STRETCHES,
    )
    matches = (
        segments.repartition("shard")
        .sortWithinPartitions("shard", F.desc("is_source"), "doc_id")
        .mapInArrow(partial(_match_shards, min_bytes, block_bytes), _FINDINGS)
    )
    return blocks.cogroup(
        _resolve_duplicate_spans(matches).groupBy("block")
    ).applyInArrow(_remove_spans, _RESULT)


def _read_block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's ids, bytes and offsets in a deterministic order."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return numbers(rows["doc_id"]), *binary_to_numpy(rows["text"])


def _anchored_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, start, count and anchor hash of each run of same-anchor windows.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024). For 50-byte windows, each anchor
    is 29 bytes long and covers 15 windows on average.
    """
    n_windows = max(len(data) - width + 1, 0)
    n_seeds = width - _SEED_BYTES + 1
    modulus = (n_seeds + 1) // 2
    uint64_view = arrays.sliding_uint64(data)
    anchor_positions = np.empty(n_windows, np.int32)
    seed_multiplier = (arrays.HASH_MULTIPLIER << 64 - 8 * _SEED_BYTES) % 2**64
    for start in range(0, n_windows, _WINDOWS_PER_STEP):
        end = min(start + _WINDOWS_PER_STEP, n_windows)
        seed_keys = uint64_view[start : end + n_seeds - 1] * seed_multiplier
        seed_keys &= 0xFFFFFFFF00000000
        seed_keys |= np.arange(start, end + n_seeds - 1, dtype=np.uint64)
        min_positions = _sliding_minimum(seed_keys, n_seeds).astype(np.int32)
        needs_wrap = min_positions - np.arange(start, end, dtype=np.int32) >= modulus
        anchor_positions[start:end] = min_positions - needs_wrap * np.int32(modulus)
    is_boundary = np.ones(n_windows + 1, bool)
    is_boundary[1:-1] = anchor_positions[1:] != anchor_positions[:-1]
    is_boundary[np.clip([offsets, offsets - width + 1], 0, n_windows)] = True
    bounds = np.flatnonzero(is_boundary)
    doc_idx = arrays.parent_indices_at(offsets, bounds[:-1])
    valid_runs = np.flatnonzero(bounds[:-1] + width <= offsets[doc_idx + 1])
    starts = bounds[valid_runs]
    hashes = np.zeros(len(valid_runs), np.uint64)
    anchor_starts = anchor_positions[starts].astype(np.int64)
    anchor_bytes = width - modulus + 1
    for byte_offset in range(0, anchor_bytes, 8):
        part = (
            uint64_view[anchor_starts + byte_offset]
            & arrays.LOW_BYTE_MASKS[min(anchor_bytes - byte_offset, 8)]
        )
        hashes = arrays.mix64(hashes + part)
    return doc_idx[valid_runs], starts, bounds[valid_runs + 1] - starts, hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _list_anchors(rows: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Emit one record per distinct anchor in a block, aggregated over its documents."""
    ids, data, offsets = _read_block(rows)
    doc_idx, _, _, hashes = _anchored_windows(data, offsets, width)
    order = np.argsort(hashes)
    starts, counts = arrays.runs(hashes[order])
    doc_ids = ids[doc_idx[order]]
    anchors = np.empty(len(starts), _ANCHOR)
    anchors["hash"], anchors["block"] = hashes[order[starts]], rows["block"][0].as_py()
    anchors["first_doc"] = first_doc = np.minimum.reduceat(doc_ids, starts)
    anchors["holders"] = np.where(
        np.maximum.reduceat(doc_ids, starts) > first_doc, counts, 1
    )
    return pack_records(anchors, anchors["hash"] % n_buckets)


def _find_shared_anchors(packets: pa.Table) -> pa.Table:
    """Route shared anchors back to their blocks with an approximate document count and lowest id."""
    anchors = unpack_records(packets, _ANCHOR)
    anchors = anchors.take(np.argsort(anchors["hash"]))
    starts, counts = arrays.runs(anchors["hash"])
    doc_counts = np.add.reduceat(anchors["holders"], starts, dtype=np.int64)
    anchors["holders"] = np.repeat(np.minimum(doc_counts, 2**32 - 1), counts)
    anchors["first_doc"] = np.repeat(
        np.minimum.reduceat(anchors["first_doc"], starts), counts
    )
    shared_anchors = anchors.compress(anchors["holders"] > 1)
    return pack_records(shared_anchors, shared_anchors["block"])


def _extract_segments(
    rows: pa.Table, packets: pa.Table, width: int, n_shards: int, docs_per_slice: int
) -> pa.Table:
    """Extract a block's source and target segments, merging adjacent runs with the same ``first_doc``.

    Targets of a frequent anchor are salted across several shards, and its source is copied to each.
    """
    ids, data, offsets = _read_block(rows)
    shared_anchors = unpack_records(packets, _ANCHOR)
    shared_anchors = shared_anchors.take(np.argsort(shared_anchors["hash"]))
    doc_idx, starts, counts, hashes = _anchored_windows(data, offsets, width)
    found, anchor_idx = arrays.find_sorted(
        np.ascontiguousarray(shared_anchors["hash"]), hashes
    )
    doc_id, first_doc = ids[doc_idx[found]], shared_anchors["first_doc"][anchor_idx]
    starts, counts = starts[found], counts[found]
    n_slices = np.minimum(
        _slice_counts(shared_anchors["holders"][anchor_idx], docs_per_slice), n_shards
    )

    skipped_bytes = starts - arrays.lengths_to_offsets(counts)[:-1]
    run_starts, _ = arrays.runs(skipped_bytes, first_doc, n_slices)
    n_copies = np.where(doc_id == first_doc, n_slices, 1)[run_starts]
    lengths = np.repeat(np.add.reduceat(counts, run_starts) + width - 1, n_copies)
    doc_id, first_doc, starts, n_slices = (
        np.repeat(column[run_starts], n_copies)
        for column in (doc_id, first_doc, starts, n_slices)
    )
    is_source = doc_id == first_doc
    salt = np.where(
        is_source, arrays.concat_ranges(0, n_copies), _hash_ids(doc_id) % n_slices
    )
    return pa.table(
        {
            "shard": (_hash_ids(first_doc) + salt) % n_shards,
            "is_source": is_source,
            "is_sliced": n_slices > 1,
            "doc_id": doc_id,
            "block": np.full(len(starts), rows["block"][0].as_py()),
            "start": starts,
            "text": binary_column(
                data[arrays.concat_ranges(starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            ),
        }
    )


def _slice_counts(doc_counts: np.ndarray, docs_per_slice: int) -> np.ndarray:
    """Return slice counts, rounded up to powers of four so that neighbouring anchors mostly agree.
    The square-root cap balances source replication against the number of targets per slice.
    """
    ideal_slices = np.clip(doc_counts / docs_per_slice, 1, np.sqrt(doc_counts))
    return 4 ** np.ceil(np.log2(ideal_slices) / 2).astype(np.int64)


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (arrays.mix64(ids) >> 2).view(np.int64)


def _match_shards(
    width: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        chunk.slice(start, count)
        for chunk in chunk_batches(batches, chunk_bytes)
        for start, count in zip(
            *arrays.runs(numbers(chunk["shard"]), numbers(chunk["is_source"]))
        )
    )
    for _, shard_parts in groupby(parts, lambda part: part["shard"][0]):
        yield from _match_shard(shard_parts, width)


def _match_shard(
    parts: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Index a shard's sources and stream its targets against the index in id order.

    The only target state retained is the unmatched windows not seen in an earlier target.
    """
    sources, index = [], None
    seen_windows = pa.array([], pa.binary())
    seen_doc_ids = np.zeros(0, np.int64)
    for part in parts:
        if part["is_source"][0].as_py():
            sources.append(part["text"])
            continue
        index = index or RunLengthIndex(*binary_to_numpy(pa.chunked_array(sources)))
        data, offsets = binary_to_numpy(part["text"])
        is_window_start = np.ones(len(data), bool)
        is_window_start[offsets[1:, None] - np.arange(1, width)] = False
        is_duplicate = is_window_start & (
            index.matching_statistics(data, width) == width
        )

        unmatched_starts = np.flatnonzero(is_window_start & ~is_duplicate)
        n_seen = len(seen_doc_ids)
        target_idx = arrays.parent_indices_at(offsets, unmatched_starts)
        seen_windows = pa.concat_arrays(
            [seen_windows, _window_column(data, unmatched_starts, width)]
        )
        seen_doc_ids = np.append(seen_doc_ids, numbers(part["doc_id"])[target_idx])
        in_earlier_doc = _has_earlier_holder(seen_windows, seen_doc_ids)
        seen_windows = seen_windows.filter(~in_earlier_doc)
        seen_doc_ids = seen_doc_ids[~in_earlier_doc]
        is_duplicate[unmatched_starts] = in_earlier_doc[n_seen:]
        undecided = unmatched_starts[
            numbers(part["is_sliced"])[target_idx] & ~in_earlier_doc[n_seen:]
        ]
        yield _build_match_batch(part, is_duplicate, undecided, width)


def _build_match_batch(
    targets: pa.RecordBatch, is_duplicate: np.ndarray, undecided: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build a batch of duplicate spans and undecided windows that need a cross-slice comparison."""
    data, offsets = binary_to_numpy(targets["text"])
    starts, ends = arrays.find_true_spans(is_duplicate)
    null_windows = pa.nulls(len(starts), pa.binary())
    starts = np.append(starts, undecided)
    ends = np.append(ends, undecided + 1)
    target_idx = arrays.parent_indices_at(offsets, starts)
    shift = numbers(targets["start"])[target_idx] - offsets[target_idx]
    return pa.record_batch(
        {
            "block": numbers(targets["block"])[target_idx],
            "start": starts + shift,
            "end": ends + shift + width - 1,
            "doc_id": numbers(targets["doc_id"])[target_idx],
            "undecided": pa.concat_arrays(
                [null_windows, _window_column(data, undecided, width)]
            ),
        }
    )


def _window_column(data: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return binary_column(windows.ravel(), np.arange(len(starts) + 1) * width)


def _has_earlier_holder(windows: pa.Array, doc_id: np.ndarray) -> np.ndarray:
    codes = numbers(windows.dictionary_encode().indices)
    first_doc = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, codes, doc_id)
    return doc_id > first_doc[codes]


def _resolve_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Return all spans to remove. A slice reports an undecided window only for its earliest document."""
    is_decided = F.isnull("undecided")
    window_spec = Window.partitionBy(
        "undecided", F.when(is_decided, F.xxhash64("block", "start"))
    )
    is_duplicate = is_decided | (F.col("doc_id") > F.min("doc_id").over(window_spec))
    flagged = matches.select("block", "start", "end", is_duplicate.alias("is_repeat"))
    return flagged.filter("is_repeat").drop("is_repeat")


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    ids, data, offsets = _read_block(rows)
    # Add a one-byte gap between documents so that merged spans never cross a document boundary.
    padding = arrays.parent_indices_at(offsets, numbers(spans["start"]))
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = arrays.merge_spans(
        numbers(spans["start"]) + padding, numbers(spans["end"]) + padding
    )
    doc_idx = arrays.parent_indices_at(padded_offsets, starts)
    span_offsets = np.searchsorted(starts, padded_offsets)
    removed = pa.StructArray.from_arrays(
        [starts - padded_offsets[doc_idx], ends - padded_offsets[doc_idx]],
        ["start", "end"],
    )
    retained_bytes = np.delete(
        data, arrays.concat_ranges(starts - doc_idx, ends - starts)
    )
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": np.diff(offsets),
            "removed": list_column(removed, span_offsets),
            "kept": binary_column(
                retained_bytes,
                offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
