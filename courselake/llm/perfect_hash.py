"""Minimal perfect hashing of 64-bit keys using the hash-and-displace algorithm.

Keys are hashed into small buckets, each with a *pilot* value that maps its keys to unique slots
(Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009). A lookup reads
one pilot. There are exactly as many slots as keys, and the pilots take 16 bits per key.
"""

import numpy as np

from courselake.llm import arrays

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(size: int) -> int:
    """Return the number of buckets for ``size`` keys."""
    return size // 2 + 1


def bucket_indices(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket index, which is also the index of its pilot."""
    return (arrays.mix64(keys) % pilot_count(size)).view(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Map keys to slots using their pilots. A negative pilot encodes a singleton bucket's slot."""
    displaced = (
        arrays.mix64(keys + pilots.astype(np.uint64) * arrays.HASH_MULTIPLIER) % size
    )
    return np.where(pilots < 0, -1 - pilots, displaced.view(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct unsigned keys to contiguous slots starting at 0.

    Buckets are placed largest first. All buckets of the same size try their next pilot together,
    and a pilot is accepted if its slots are free and not claimed earlier in the same round.
    """
    size = len(keys)
    if len(arrays.runs(np.sort(keys))[0]) < size:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = bucket_indices(keys, size)
    keys = keys[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=pilot_count(size))
    offsets = arrays.lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            pilots[pending] += 1
            bucket_keys = keys[offsets[pending, None] + np.arange(bucket_size)]
            slots = slot_indices(bucket_keys, pilots[pending, None], size)
            is_first = np.zeros(slots.shape, bool)
            is_first.flat[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first & ~is_occupied[slots]).all(axis=1)
            is_occupied[slots[is_placed]] = True
            pending = pending[~is_placed]
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~is_occupied)
    return pilots
