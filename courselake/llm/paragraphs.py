"""Exact and near-duplicate paragraph removal across a corpus.

Each line is treated as a paragraph. Paragraph-level matching misses passages copied into the
middle of other text, so sentences are also deduplicated against each other.
Words are compared by 64-bit hash, ignoring case and punctuation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import (
    binary_column,
    binary_to_numpy,
    chunk_batches,
    list_column,
    map_text_column,
)
from courselake.llm.corpus import select_texts_with_id, row_key, checkpoint
from courselake.llm.margins import extend_duplicate_spans
from courselake.llm.minhash import (
    band_keys,
    cluster_units,
    find_colliding_units,
    tune_bands,
)
from courselake.llm.phrases import Spans, select_minimizer_phrases
from courselake.llm.words import split_words
from courselake.operators.joins import lookup_join
from courselake.operators.sizing import repartition_small_input
from courselake.sources.scratch import materialize_result

_ROW_KEYS = ["doc_id", "row_key"]
_PASSAGE_SCHEMA = (
    "doc_id long, row_key long, start int, end int, paragraph int, is_paragraph boolean, "
    "is_short boolean, has_break boolean, unit long, keys binary"
)


def deduplicate_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 12,
    recall: float = 0.99,
    tile_units: int = 512,
    margin_bytes: int = 0,
    passage_words: int = 48,
    every_line: bool = False,
) -> DataFrame:
    """Keep the first paragraph of each near-duplicate cluster, ordered by id and then position.

    Two paragraphs are linked if the exact Jaccard similarity of their shingles is at least
    ``threshold``. LSH banding finds pairs at the threshold with probability ``recall`` and always
    finds exact duplicates. Paragraphs shorter than one shingle are skipped by default. With
    ``every_line`` they are matched exactly, and only lines with no words are skipped. Sentences
    shorter than ``min_words`` words repeat by chance and are not removed individually.

    With ``margin_bytes``, each removed span is extended by up to that many bytes on either side
    to cover words that also surround the cluster's first occurrence, provided they make up at
    least one shingle and that occurrence is in another row. This removes a copied passage in
    full, including short sentences, line breaks and truncated ends. To avoid missing passages of
    ``passage_words`` words, any window of that length without a complete sentence contributes a
    phrase of ``min_words`` words, which must match exactly. The phrase is kept in the first row
    that contains it and removed everywhere in later rows. Paragraphs shorter than ``min_words``
    words are not evidence of a copied passage, so they are removed without extension.

    Returns ``doc_id``, the remaining ``text`` and ``removed``: an array of byte spans (``start``,
    exclusive ``end``) with ``kept_in``, the document containing the cluster's first occurrence.
    Null text is returned as an empty string. Rows with a null id are dropped. Rows sharing an id
    are all returned, and identical rows count as one document. ``tile_units`` does not affect
    the result.
    """
    if not 0 < shingle_words <= min_words:
        raise ValueError("shingle_words must be from 1 to min_words")
    if margin_bytes > 0 and passage_words < min_words:
        raise ValueError("passage_words must be at least min_words")
    stretch_words = passage_words if margin_bytes > 0 else None
    bands, rows = tune_bands(threshold, recall)
    texts = repartition_small_input(select_texts_with_id(docs))
    texts = texts.select(
        "doc_id", row_key(texts).alias("row_key"), F.col("text").cast("binary")
    )

    def find_duplicates() -> DataFrame:
        word_limits = (
            shingle_words,
            1 if every_line else shingle_words,
            min_words,
            stretch_words,
        )
        compute_signatures = partial(
            _compute_passage_signatures, *word_limits, bands, rows
        )
        signatures = checkpoint(texts.mapInArrow(compute_signatures, _PASSAGE_SCHEMA))
        colliding_units = find_colliding_units(
            signatures.dropna(subset="keys"), bands, tile_units
        )
        is_phrase = F.isnull("keys") & ~F.col("is_paragraph")
        passages = signatures.withColumn("is_phrase", is_phrase).drop("keys")
        passages = _find_duplicate_candidates(passages, colliding_units)
        shingle_sets = _shingle_sets(texts, passages, colliding_units, shingle_words)
        clusters = cluster_units(colliding_units, shingle_sets, threshold, tile_units)
        clustered = lookup_join(passages, clusters, ["unit"])
        return _find_duplicate_passages(
            checkpoint(clustered.withColumn("cluster", F.coalesce("cluster", "unit")))
        )

    def collect_removed_spans() -> DataFrame:
        duplicates = materialize_result(docs.sparkSession, find_duplicates)
        if margin_bytes > 0:
            duplicates = extend_duplicate_spans(
                duplicates, texts, margin_bytes, shingle_words, F.col("is_short")
            )
            # Preserve the trailing line break when a copied passage ends with a short paragraph.
            duplicates = duplicates.filter(
                "NOT (is_short AND has_break AND end - start = 1)"
            )
        span = F.struct("start", "end", F.col("first.doc_id").alias("kept_in"))
        return duplicates.groupBy(*_ROW_KEYS).agg(
            F.sort_array(F.collect_set(span)).alias("removed")
        )

    removed = materialize_result(docs.sparkSession, collect_removed_spans)
    spans = F.coalesce("removed", F.array())
    return texts.join(removed, _ROW_KEYS, "left").select(
        "doc_id", _remove_spans(spans).alias("text"), spans.alias("removed")
    )


def _compute_passage_signatures(
    shingle_words: int,
    line_words: int,
    min_words: int,
    stretch_words: int | None,
    bands: int,
    rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the content hash and LSH band keys of each sufficiently long paragraph and sentence.

    A paragraph's band keys are offset by one to avoid collisions with its own longest sentence.
    Paragraphs shorter than one shingle are hashed whole and have no band keys.
    If ``stretch_words`` is set, minimizer phrases are also yielded, without band keys.
    """
    for chunk in chunk_batches(batches):
        data, offsets = binary_to_numpy(chunk["text"])
        boundaries, line_offsets = _sentence_offsets(data, offsets)
        words = split_words(binary_column(data, boundaries).view(pa.string()))
        line_idx = arrays.parent_indices(line_offsets)
        sentence_idx = np.arange(len(boundaries) - 1)
        start_idx = np.append(line_offsets[:-1], sentence_idx)
        end_idx = np.append(line_offsets[1:], sentence_idx + 1)
        is_paragraph = np.arange(len(start_idx)) < len(line_offsets) - 1
        word_counts = words.offsets[end_idx] - words.offsets[start_idx]
        is_eligible = word_counts >= np.where(is_paragraph, line_words, min_words)
        start_idx = start_idx[is_eligible]
        end_idx = end_idx[is_eligible]
        is_paragraph, word_counts = is_paragraph[is_eligible], word_counts[is_eligible]

        shingles = arrays.hash_ngrams(words.hashes, shingle_words)
        shingle_starts = words.offsets[start_idx]
        exact_only = word_counts < shingle_words
        shingle_ends = shingle_starts + np.maximum(word_counts - shingle_words + 1, 1)
        uint64_view = arrays.sliding_uint64(words.hashes.view(np.uint8))
        shingles[shingle_starts[exact_only]] = arrays.hash_spans(
            uint64_view, 8 * shingle_starts[exact_only], 8 * word_counts[exact_only]
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
        keys = (
            band_keys(shingles, shingle_starts, shingle_ends, bands, rows)
            + is_paragraph[:, None]
        )
        keys = binary_column(keys.ravel(), np.arange(len(keys) + 1) * 8 * bands)
        row_idx = arrays.parent_indices_at(offsets, boundaries[start_idx])
        has_break = data[boundaries[end_idx] - 1] == ord("\n")
        keeps_line_break = ~is_paragraph & has_break
        spans = Spans(
            row_idx,
            boundaries[start_idx] - offsets[row_idx],
            boundaries[end_idx] - offsets[row_idx],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "row_key": chunk["row_key"].take(row_idx),
                "start": spans.starts.astype(np.int32),
                "end": (spans.ends - keeps_line_break).astype(np.int32),
                "paragraph": (
                    boundaries[line_offsets[line_idx[start_idx]]] - offsets[row_idx]
                ).astype(np.int32),
                "is_paragraph": is_paragraph,
                "is_short": word_counts < min_words,
                "has_break": has_break,
                "unit": arrays.mix64(
                    prefix_sums[shingle_ends]
                    - prefix_sums[shingle_starts]
                    + is_paragraph
                ).view(np.int64),
                "keys": pc.if_else(exact_only, pa.scalar(None, pa.binary()), keys),
            }
        )
        if stretch_words:
            sentences = Spans(*(field[~is_paragraph] for field in spans))
            phrases, hashes = select_minimizer_phrases(
                chunk["text"], sentences, stretch_words, min_words
            )
            row_starts = offsets[phrases.rows]
            line_starts = boundaries[line_offsets]
            paragraph_starts = (
                line_starts[
                    arrays.parent_indices_at(line_starts, row_starts + phrases.starts)
                ]
                - row_starts
            )
            yield _build_phrase_batch(chunk, phrases, paragraph_starts, hashes)


def _build_phrase_batch(
    chunk: pa.RecordBatch,
    phrases: Spans,
    paragraph_starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(phrases.rows),
            "row_key": chunk["row_key"].take(phrases.rows),
            "start": phrases.starts.astype(np.int32),
            "end": phrases.ends.astype(np.int32),
            "paragraph": paragraph_starts.astype(np.int32),
            "is_paragraph": np.zeros(len(hashes), bool),
            "is_short": np.zeros(len(hashes), bool),
            "has_break": np.zeros(len(hashes), bool),
            "unit": hashes.view(np.int64),
            "keys": pa.nulls(len(hashes), pa.binary()),
        }
    )


def _sentence_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries as byte offsets, and line boundaries as indices into them."""
    line_starts = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    boundaries = np.union1d(
        line_starts, np.flatnonzero(is_terminator[:-1] & (data[1:] == ord(" "))) + 2
    )
    return boundaries, np.searchsorted(boundaries, line_starts)


def _find_duplicate_candidates(
    passages: DataFrame, colliding_units: DataFrame
) -> DataFrame:
    """Return passages with an exact duplicate or an LSH collision. The rest need no comparison."""
    occurrences = passages.select("unit").union(colliding_units.select("unit"))
    candidate_units = checkpoint(
        occurrences.groupBy("unit").count().filter("count > 1").select("unit")
    )
    return checkpoint(lookup_join(passages, candidate_units, ["unit"], "semi"))


def _shingle_sets(
    texts: DataFrame,
    passages: DataFrame,
    colliding_units: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Compute the distinct ``shingles`` of each colliding ``unit`` from one of its occurrences."""

    def distinct_shingles(passage_texts: pa.Array) -> pa.Array:
        words = split_words(passage_texts)
        counts = np.diff(words.offsets) - shingle_words + 1
        shingles = arrays.hash_ngrams(words.hashes, shingle_words).view(np.int64)
        values, codes = np.unique(
            shingles[arrays.concat_ranges(words.offsets[:-1], counts)],
            return_inverse=True,
        )
        row_bases = np.arange(len(passage_texts) + 1) * len(values)
        packed_keys = np.sort(np.repeat(row_bases[:-1], counts) + codes)
        packed_keys = packed_keys[arrays.runs(packed_keys)[0]]
        return list_column(
            values[packed_keys % len(values)], np.searchsorted(packed_keys, row_bases)
        )

    spans_by_row = (
        passages.groupBy("unit")
        .agg(F.min(F.struct(*_ROW_KEYS, "start", "end")).alias("place"))
        .join(colliding_units, "unit", "semi")
        .select("unit", "place.*")
        .groupBy(*_ROW_KEYS)
        .agg(F.collect_list(F.struct("unit", "start", "end")).alias("wanted"))
    )
    substrings = F.transform(
        "wanted",
        lambda span: F.struct(
            span["unit"].alias("unit"), _piece(span["start"], span["end"])
        ),
    )
    unit_texts = texts.join(spans_by_row, _ROW_KEYS).select(
        F.inline(substrings).alias("unit", "piece")
    )
    shingles = map_text_column(distinct_shingles, "array<long>", F.col("piece"))
    return checkpoint(unit_texts.select("unit", shingles.alias("shingles")))


def _find_duplicate_passages(passages: DataFrame) -> DataFrame:
    """Return the passages to remove, each with the location of its cluster's ``first`` occurrence.
    Only sentences in retained paragraphs are compared, so every cluster keeps one occurrence.
    """
    duplicate_paragraphs = checkpoint(
        _exclude_first_per_cluster(passages.filter("is_paragraph"))
    )
    # A phrase starting in a short paragraph extends past it, so it must still be checked.
    long_duplicates = duplicate_paragraphs.filter("NOT is_short")
    sentences = passages.filter("NOT is_paragraph").join(
        long_duplicates, [*_ROW_KEYS, "paragraph"], "anti"
    )
    return duplicate_paragraphs.unionByName(
        _exclude_first_per_cluster(checkpoint(sentences))
    ).drop("paragraph")


def _exclude_first_per_cluster(passages: DataFrame) -> DataFrame:
    location = F.struct(*_ROW_KEYS, "start", "end")
    first_occurrences = passages.groupBy("cluster").agg(F.min(location).alias("first"))
    is_phrase_in_first_row = F.col("is_phrase") & (
        F.col("row_key") == F.col("first.row_key")
    )
    is_retained = (location == F.col("first")) | is_phrase_in_first_row
    duplicates = lookup_join(passages, first_occurrences, ["cluster"], "inner").filter(
        ~is_retained
    )
    return duplicates.select(
        *_ROW_KEYS, "paragraph", "start", "end", "first", "is_short", "has_break"
    )


def _piece(start: Column, end: Column) -> Column:
    return F.substring("text", start + 1, end - start).cast("string")


def _remove_spans(spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length("text"))
    return F.array_join(F.zip_with(starts, ends, _piece), "")
