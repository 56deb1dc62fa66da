"""Benchmark contamination detection using word-level fuzzy matching.

The random-walk embedding of Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding
and Computing Edit Distance in the Low Distance Regime" (2016), maps small edit distances to small
Hamming distances. Each repetition runs an independent walk and samples a few coordinates as an LSH
key. An item-sized window that shares a key with an item becomes a candidate, and is verified by
exact edit distance.

Walks rarely realign after a run of insertions or deletions, so an n-gram count filter also
generates candidates: a window qualifies if it contains at least as many of an item's bigrams as
must survive the allowed edits. This filter has no false negatives, wherever the edits occur.

The benchmark is broadcast in blocks of bounded size, so searching does not require shuffling the
corpus. Word matching ignores case and punctuation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import chunk_batches
from courselake.llm.corpus import row_key, checkpoint, total_text_bytes, select_texts
from courselake.llm.words import Words, split_words
from courselake.operators.relational import union_all
from courselake.operators.sizing import repartition_small_input

_MATCH_SCHEMA = (
    "row_key long, doc_id long, item_id long, item_words long, edits long, start_word long, "
    "end_word long"
)
_MAX_WINDOW_WORDS = 63
_SAMPLED_COORDINATES = 3
_TRIALS = 400
_WALKS_PER_STEP = 2**16
_WINDOWS_PER_STEP = 2**12


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The output has ``doc_id``, ``item_id``, ``item_words``, and the ``edits``, ``start_word`` and
    exclusive ``end_word`` of the closest passage, with ties broken by earliest end. Options:

    * ``max_edit_share`` (0.25): maximum word insertions, deletions and substitutions, as a fraction
      of the item's length. An item is reported if and only if it is within this edit distance.
    * ``recall`` (0.99): probability that the random walks alone find a passage with that many
      scattered edits. The n-gram count filter finds the rest, so this does not affect the result.
    * ``min_words`` (8): shorter items are too common to indicate contamination and are skipped, as
      are null items.
    * ``block_bytes`` (1 MiB): amount of benchmark text to search for in each corpus scan.

    Rows are checked independently, even with null or duplicate ids. Null text never matches.
    """
    return _find_matches(docs, benchmark, **options).drop("row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, preserving all columns."""
    contaminated = _find_matches(docs, benchmark, **options).select("row_key")
    return docs.join(contaminated, row_key(docs) == contaminated["row_key"], "anti")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.25,
    recall: float = 0.99,
    min_words: int = 8,
    block_bytes: int = 2**20,
) -> DataFrame:
    if not (0 <= max_edit_share < 0.5 and 0 < recall < 1 and min_words > 0):
        raise ValueError(
            "max_edit_share must be under 0.5, recall under 1 and min_words over 0"
        )
    texts = repartition_small_input(select_texts(docs))
    texts = texts.withColumn("row_key", row_key(texts))
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = total_text_bytes(items) // block_bytes + 1
    matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = _index_items(block_items.toArrow(), max_edit_share, recall, min_words)
        bc_index = docs.sparkSession.sparkContext.broadcast(index)
        matches.append(
            checkpoint(
                texts.mapInArrow(partial(_search_batches, bc_index), _MATCH_SCHEMA)
            )
        )
        bc_index.destroy()
    return union_all(matches)


def sampled_embeddings(windows: np.ndarray, repetitions: int) -> np.ndarray:
    """Compute LSH keys for equal-length windows of word hashes, with one row per repetition.

    At each step, a walk emits the current word and advances based on a random bit derived from
    that word and step. Walks misaligned by an edit soon realign and then stay aligned. Zero marks
    the end of a text, and walks never advance past it.
    """
    num_windows, size = windows.shape
    rng, steps = np.random.default_rng(size), 2 * size

    def sample_odd_ints(*shape: int) -> np.ndarray:
        return rng.integers(2**64, size=(*shape, repetitions, 1), dtype=np.uint64) | 1

    multipliers = sample_odd_ints(steps)
    weights = np.zeros((steps, repetitions, 1), np.uint64)
    # Sample one coordinate per segment of the walk, so a key rarely depends on a single word.
    segments = np.arange(_SAMPLED_COORDINATES)[:, None]
    sampled_steps = (
        (segments + rng.random((len(segments), repetitions))) / len(segments) * steps
    )
    weights[sampled_steps.astype(int), np.arange(repetitions)] = sample_odd_ints(
        len(segments)
    )
    words = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(num_windows) * (size + 1), (repetitions, 1))
    keys = np.tile(sample_odd_ints(), num_windows)
    for multiplier, weight in zip(multipliers, weights):
        word = words[positions]
        keys += word * weight
        positions += (word * multiplier >> 63).view(np.int64)
    return keys


def estimate_repetitions(recall: float, size: int, edits: int) -> int:
    """Estimate the repetitions needed to reach ``recall`` on windows with ``edits`` random edits."""
    rng = np.random.default_rng(0)
    texts = rng.integers(1, 2**64, (_TRIALS, 2 * size), dtype=np.uint64)
    edited = []
    for words in texts.tolist():
        for position in sorted(rng.choice(size, edits, replace=False), reverse=True):
            num_deleted, num_inserted = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
            words[position : position + num_deleted] = rng.integers(
                1, 2**63, num_inserted
            ).tolist()
        edited.append(words[:size])
    windows = np.concatenate([texts[:, :size], np.array(edited, np.uint64)])
    repetitions = 8
    while True:
        keys = sampled_embeddings(windows, repetitions)
        if (keys[:, :_TRIALS] == keys[:, _TRIALS:]).any(axis=0).mean() >= recall:
            return repetitions
        repetitions *= 2


def find_closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, end and start of the passage in ``words`` closest to ``item``."""
    # Each cell of the edit distance table is encoded as ``edits * edit_cost + passage start``.
    edit_cost = len(words) + 1
    cells = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in item:
        substitution_costs = cells[:-1] + (words != word) * edit_cost
        cells += edit_cost
        np.minimum(cells[1:], substitution_costs, out=cells[1:])
        cells = np.minimum.accumulate(cells - insertion_costs) + insertion_costs
    end = int(np.argmin(cells // edit_cost))
    edits, start = divmod(int(cells[end]), edit_cost)
    return edits, end, start


def _allowed_edits(num_words: int, max_edit_share: float) -> int:
    return int(num_words * max_edit_share + 1e-9)


def _ngram_filter_params(size: int, max_edit_share: float) -> tuple[int, int]:
    """Return the n-gram width and how many n-grams of ``size`` words must survive the edits.

    Uses bigrams, falling back to unigrams if the allowed edits could break every bigram.
    """
    edits = _allowed_edits(size, max_edit_share)
    return (2, size - 1 - 2 * edits) if size - 1 > 2 * edits else (1, size - edits)


def _index_items(
    items: pa.Table, max_edit_share: float, recall: float, min_words: int
) -> dict:
    """Build the lookup index for a block of benchmark items.

    Long items are split evenly into segments. By the pigeonhole principle, at least one segment
    has no more than its proportional share of the edits.

    * ``pair_sizes``: maps each bigram hash to a bitmask of the sizes of segments containing it.
    * ``fewest_pairs``: the minimum number of distinct bigrams in a segment of each size.
    * ``grams``: each n-gram hash plus its segment size, with one entry per item in ``gram_items``.
    """
    words = split_words(items["text"].combine_chunks())
    lengths = np.diff(words.offsets)
    num_segments = np.where(lengths >= min_words, -(-lengths // _MAX_WINDOW_WORDS), 0)
    item = np.repeat(np.arange(len(num_segments)), num_segments)
    segment = arrays.concat_ranges(0, num_segments)
    segment_starts = segment * lengths[item] // num_segments[item]
    sizes = (segment + 1) * lengths[item] // num_segments[item] - segment_starts
    max_size = int(sizes.max(initial=1))
    repetitions = estimate_repetitions(
        recall, max_size, _allowed_edits(max_size, max_edit_share)
    )
    bigrams = arrays.hash_ngrams(words.hashes, 2)
    size_masks = np.zeros(4 << len(bigrams).bit_length(), np.uint64)
    keys = np.zeros((len(sizes), repetitions), np.uint64)
    min_bigrams = {}
    postings = [np.zeros((0, 2), np.uint64)]
    for size in np.unique(sizes).tolist():
        positions = (words.offsets[item] + segment_starts)[
            sizes == size, None
        ] + np.arange(size)
        keys[sizes == size] = sampled_embeddings(words.hashes[positions], repetitions).T
        buckets = bigrams[positions[:, :-1]] & len(size_masks) - 1
        size_masks[buckets] |= 1 << size
        min_bigrams[size] = int(_count_distinct_positive(buckets + 1).min())
        width, _ = _ngram_filter_params(size, max_edit_share)
        ngrams = (
            bigrams[positions[:, :-1]]
            if width == 2
            else arrays.hash_ngrams(words.hashes[positions], 1)
        )
        item_indices = np.repeat(item[sizes == size], ngrams.shape[1]).astype(np.uint64)
        postings.append(np.column_stack([ngrams.ravel() + size, item_indices]))
    ngram_keys, ngram_items = np.unique(np.concatenate(postings), axis=0).T.copy()
    order = np.argsort(keys, axis=None)
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "words": words.hashes,
        "offsets": words.offsets,
        "fewest_pairs": min_bigrams,
        "pair_sizes": size_masks,
        "keys": keys.ravel()[order],
        "key_items": item[order // repetitions].astype(np.int32),
        "grams": ngram_keys,
        "gram_items": ngram_items.astype(np.int32),
        "repetitions": repetitions,
        "share": max_edit_share,
    }


def _search_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for chunk in chunk_batches(batches):
        words = split_words(chunk["text"])
        if matches := list(
            _verify_candidates(index, words, _find_candidates(index, words))
        ):
            row, item, item_words, edits, end, start = np.array(matches).T
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"].take(row),
                    "doc_id": chunk["doc_id"].take(row),
                    "item_id": index["item_ids"].take(item),
                    "item_words": item_words,
                    "edits": edits,
                    "start_word": start,
                    "end_word": end,
                }
            )


def _candidate_windows(index: dict, words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(size, starts)`` for the windows that pass the bigram prefilter.

    An edit breaks at most two bigrams, so windows with too few benchmark bigrams, in total or
    distinct, can be pruned before embedding. This introduces no false negatives.
    """
    bigrams = (arrays.hash_ngrams(words.hashes, 2) & len(index["pair_sizes"]) - 1).view(
        np.int64
    )
    size_masks = index["pair_sizes"][bigrams]
    matched_positions = np.flatnonzero(size_masks)
    matched_masks = size_masks[matched_positions]
    for size, min_bigrams in index["fewest_pairs"].items():
        max_missing = 2 * _allowed_edits(size, index["share"])
        if size - 1 <= max_missing:
            yield size, np.arange(len(bigrams))
            continue
        hits = matched_positions.compress(matched_masks & 1 << size != 0)
        min_starts = np.maximum(hits[size - 2 - max_missing :] + 2 - size, 0)
        dense_indices = np.flatnonzero(min_starts <= hits[: len(min_starts)])
        if not len(dense_indices):
            continue
        lows, highs = arrays.merge_spans(
            min_starts[dense_indices], hits[dense_indices] + 1
        )
        for starts in _iter_slices(
            arrays.concat_ranges(lows, highs - lows), _WINDOWS_PER_STEP
        ):
            buckets = bigrams.take(starts[:, None] + np.arange(size - 1), mode="clip")
            num_distinct = _count_distinct_positive(
                (buckets + 1) * (index["pair_sizes"][buckets] & 1 << size != 0)
            )
            yield size, starts[num_distinct >= min_bigrams - max_missing]


def _count_distinct_positive(rows: np.ndarray) -> np.ndarray:
    """Count the distinct positive values in each row."""
    return np.count_nonzero(np.diff(np.sort(rows, axis=1), axis=1, prepend=0), axis=1)


def _iter_slices(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )


def _find_candidates(index: dict, words: Words) -> np.ndarray:
    """Return sorted LSH and n-gram candidates, encoded as ``item * num_words + start``."""
    candidates = [np.zeros(0, np.int64)]
    num_words = len(words.hashes)
    batch_size = _WALKS_PER_STEP // index["repetitions"] + 1
    for size, window_starts in _candidate_windows(index, words):
        for starts in _iter_slices(window_starts, batch_size):
            positions = starts[:, None] + np.arange(size)
            text_ends = words.offsets[
                arrays.parent_indices_at(words.offsets, starts) + 1
            ]
            windows = words.hashes.take(positions, mode="clip") * (
                positions < text_ends[:, None]
            )
            keys = sampled_embeddings(windows, index["repetitions"]).ravel()
            hits, items = _lookup_items(index["keys"], index["key_items"], keys)
            candidates.append(np.unique(items * num_words + starts[hits % len(starts)]))
            candidates.append(_find_ngram_candidates(index, words, size, starts))
    return np.unique(np.concatenate(candidates))


def _find_ngram_candidates(
    index: dict, words: Words, size: int, starts: np.ndarray
) -> np.ndarray:
    """Return n-gram count filter candidates in these windows as ``item * num_words + position``."""
    (width, min_ngrams), num_words = _ngram_filter_params(size, index["share"]), len(
        words.hashes
    )
    lows, highs = arrays.merge_spans(starts, np.minimum(starts + size, num_words))
    positions = arrays.concat_ranges(lows, highs - lows)
    ngram_keys = arrays.hash_ngrams(words.hashes[positions], width) + size
    hits, items = _lookup_items(index["grams"], index["gram_items"], ngram_keys)
    encoded_hits = np.sort(items * num_words + positions[hits])
    last_hits = encoded_hits[min_ngrams - 1 :]
    first_hits = encoded_hits[: len(last_hits)]
    return first_hits[last_hits - first_hits <= size - width]


def _lookup_items(
    sorted_keys: np.ndarray, items: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``query_keys`` in ``sorted_keys``, returning each match's query index and item."""
    hits, entries = arrays.find_sorted(sorted_keys, query_keys)
    counts = np.searchsorted(sorted_keys, query_keys[hits], "right") - entries
    return np.repeat(hits, counts), items[arrays.concat_ranges(entries, counts)].astype(
        np.int64
    )


def _verify_candidates(
    index: dict, words: Words, candidates: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield ``(row, item, item length, edits, end, start)`` for each match near the candidates."""
    items, positions = np.divmod(candidates, max(len(words.hashes), 1))
    rows = arrays.parent_indices_at(words.offsets, positions)
    for first, count in zip(*arrays.runs(items, rows)):
        item, row = items[first], rows[first]
        pattern = index["words"][index["offsets"][item] : index["offsets"][item + 1]]
        text = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        max_edits = _allowed_edits(len(pattern), index["share"])
        hits = positions[first : first + count] - words.offsets[row]
        margin = len(pattern) + max_edits
        passages = []
        for low, high in zip(
            *arrays.merge_spans(np.maximum(hits - margin, 0), hits + 2 * margin)
        ):
            edits, end, start = find_closest_passage(pattern, text[low:high])
            passages.append((edits, low + end, low + start))
        if min(passages)[0] <= max_edits:
            yield row, item, len(pattern), *min(passages)
