"""Minimizer phrases for fingerprinting long windows of text that contain no complete sentence.

Selection depends only on content, as in Schleimer, Wilkerson and Aiken, "Winnowing" (2003), so
identical windows yield the same phrase regardless of position.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from courselake.llm import arrays
from courselake.llm.words import space_terminated_bytes

_WINDOWS_PER_STEP = 2**12


class Spans(NamedTuple):
    """Byte ranges, each relative to the start of its row's text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def select_minimizer_phrases(
    texts: pa.Array, sentences: Spans, window_words: int, phrase_words: int
) -> tuple[Spans, np.ndarray]:
    """Return the span and hash of one phrase per window that fully contains none of ``sentences``.

    The phrase with the lowest hash in the window is selected. Words are split on whitespace and
    compared byte by byte. Overlapping occurrences of the same phrase are merged into one span.
    """
    data, offsets = space_terminated_bytes(texts)
    starts, ends = arrays.find_true_spans(data > ord(" "))
    word_hashes = arrays.hash_spans(arrays.sliding_uint64(data), starts, ends - starts)
    phrase_hashes = arrays.hash_ngrams(word_hashes, phrase_words)
    word_offsets = np.searchsorted(starts, offsets)
    row_idx = arrays.parent_indices(word_offsets)

    needs_phrase = (
        np.arange(len(word_hashes)) + window_words <= word_offsets[row_idx + 1]
    )
    sentence_starts = np.searchsorted(
        starts, offsets[sentences.rows] + sentences.starts
    )
    sentence_ends = np.searchsorted(starts, offsets[sentences.rows] + sentences.ends)
    first_windows = np.maximum(sentence_ends - window_words + 1, 0)
    needs_phrase[
        arrays.concat_ranges(
            first_windows, np.maximum(sentence_starts - first_windows, 0)
        )
    ] = False

    window_starts = np.flatnonzero(needs_phrase)
    is_selected = np.zeros(len(word_hashes), bool)
    phrase_offsets = np.arange(window_words - phrase_words + 1)
    for batch_starts in np.array_split(
        window_starts, len(window_starts) // _WINDOWS_PER_STEP + 1
    ):
        is_selected[
            batch_starts
            + phrase_hashes[batch_starts[:, None] + phrase_offsets].argmin(axis=1)
        ] = True
    selected = np.flatnonzero(is_selected)
    selected = selected[np.argsort(phrase_hashes[selected], kind="stable")]
    overlap_groups = np.cumsum(np.diff(selected, prepend=0) >= phrase_words)
    run_starts, run_lengths = arrays.runs(phrase_hashes[selected], overlap_groups)
    selected, last_words = (
        selected[run_starts],
        selected[run_starts + run_lengths - 1] + phrase_words - 1,
    )
    row_starts = offsets[row_idx[selected]]
    return (
        Spans(
            row_idx[selected],
            starts[selected] - row_starts,
            ends[last_words] - row_starts,
        ),
        phrase_hashes[selected],
    )
