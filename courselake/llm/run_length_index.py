"""A run-length BWT index (r-index) over one text shard, with matching statistics queries.

The index follows Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded
Space" (2018). Patterns are streamed as in Boucher et al., "PHONI: Streamed Matching Statistics
with Multi-Genome References" (2021), vectorized across chunks of the pattern.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from courselake.llm.arrays import lengths_to_offsets, runs

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_LANE_CAPS = 4


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform with suffix array samples at run boundaries.

    Runs are sorted by symbol and then by row, so a rank query takes a single binary search.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        """Index byte strings given as a flat buffer and offsets. Matches never span two strings."""
        text = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:-1], _SEPARATOR
        )
        self._text = np.append(text, np.uint16(_END))
        suffixes = suffix_array(self._text)
        # The text is cyclic: the position before the start wraps around to the end.
        suffixes[suffixes == 0] = len(suffixes)
        bwt = self._text[suffixes - 1]
        run_starts, lengths = runs(bwt)
        symbol_order = np.argsort(bwt[run_starts], kind="stable")
        run_starts = run_starts[symbol_order]
        self._lengths = lengths[symbol_order]
        self._keys = bwt[run_starts].astype(np.int64) * len(self._text) + run_starts
        self._next_rows = lengths_to_offsets(self._lengths)
        self._first_samples = suffixes[run_starts]
        self._last_samples = suffixes[run_starts + self._lengths - 1]

    @property
    def run_count(self) -> int:
        """The number of BWT runs, which is small for repetitive text."""
        return len(self._keys)

    def matching_statistics(self, pattern: np.ndarray, max_length: int) -> np.ndarray:
        """Return the longest match length starting at each byte, capped at ``max_length``."""
        chunk_size = _LANE_CAPS * max_length
        padded = np.pad(
            pattern, (0, chunk_size + max_length - len(pattern) % chunk_size - 1)
        )
        chunks = sliding_window_view(padded, chunk_size + max_length - 1)[::chunk_size]
        text_windows = sliding_window_view(
            np.pad(self._text, (0, max_length)), max_length
        )
        statistics = np.empty(chunks.shape[::-1], np.min_scalar_type(max_length))
        row, length = np.zeros((2, len(chunks)), np.int64)
        position = np.full(len(chunks), len(self._text) - 1)
        for step in reversed(range(chunks.shape[1])):
            symbol = chunks[:, step].astype(np.int64) + _FIRST_BYTE
            key = symbol * len(self._text) + row
            run = np.searchsorted(self._keys, key, "right") - 1
            run_offset = key - self._keys[run]
            row = self._next_rows[run] + run_offset
            mismatch = np.flatnonzero(run_offset >= self._lengths[run])
            row[mismatch], position[mismatch], length[mismatch] = self._jump(
                run[mismatch],
                symbol[mismatch],
                position[mismatch],
                length[mismatch],
                text_windows,
            )
            position -= 1
            statistics[step] = length = np.minimum(length + 1, max_length)
        result = statistics[:chunk_size].T.ravel()[: len(pattern)]
        # Clip trailing matches, which may extend into the padding.
        result[-max_length:] = np.minimum(
            result[-max_length:], np.arange(len(result[-max_length:]), 0, -1)
        )
        return result

    def _jump(self, prev_run, symbol, position, length, text_windows):
        """Resume from the previous or next run of ``symbol``, whichever retains the longer match.

        Returns the next row, the sampled position and the retained match length, which is -1 for
        an unknown symbol.
        """
        next_run = np.minimum(prev_run + 1, self.run_count - 1)
        current_window = text_windows[position]

        def common_prefix_length(run, sample):
            is_mismatch = text_windows[sample] != current_window
            is_mismatch[:, -1] = True
            has_symbol = self._keys[run] // len(self._text) == symbol
            return np.where(
                has_symbol, np.minimum(length, is_mismatch.argmax(axis=1)), -1
            )

        prev_pos = self._last_samples[prev_run]
        next_pos = self._first_samples[next_run]
        prev_lcp = common_prefix_length(prev_run, prev_pos)
        next_lcp = common_prefix_length(next_run, next_pos)
        use_next = (next_lcp > prev_lcp) & (next_run > prev_run)
        row = self._next_rows[prev_run + 1] - 1 + use_next
        return (
            row,
            np.where(use_next, next_pos, prev_pos),
            np.where(use_next, next_lcp, prev_lcp),
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling from 9-bit symbols ending in a unique zero."""
    size = len(symbols)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes[tied_rows] = sorted_suffixes = suffixes[tied_rows[order]]
        starts, counts = runs(keys[order])
        rank[sorted_suffixes] = np.repeat(tied_rows[starts], counts)
        tied_rows = tied_rows[np.repeat(counts > 1, counts)]
        keys = (
            rank[suffixes[tied_rows]] * size + rank[suffixes[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffixes
