"""Word tokenisation and hashing, ignoring case and punctuation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courselake.llm.arrays import sliding_uint64, hash_spans, find_true_spans
from courselake.llm.batches import binary_to_numpy

_WIDE_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class Words(NamedTuple):
    """The word tokens of a batch of texts. ``offsets`` delimits the tokens of each text."""

    hashes: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    first_bytes: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into lower-case alphanumeric tokens, one per character in unspaced scripts."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATOR, " ")
    data, offsets = space_terminated_bytes(
        pc.replace_substring_regex(normalised, _UNSPACED_LETTER, r" \0 ")
    )
    starts, ends = find_true_spans(
        (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    )
    byte_windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = hash_spans(byte_windows, starts, lengths)
    return Words(
        hashes, np.searchsorted(starts, offsets), lengths, byte_windows[starts]
    )


def space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, appending a space to each so no word spans two texts."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    return binary_to_numpy(pc.binary_join_element_wise(texts, empty, space))
