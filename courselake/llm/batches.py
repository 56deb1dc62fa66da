"""Moving data between Arrow batches and NumPy inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from courselake.llm.arrays import lengths_to_offsets, runs

PACKET_SCHEMA = "target long, records binary"

_CHUNK_BYTES = 2**20


def map_text_column(
    compute: Callable[[pa.Array], pa.Array], dtype: str, text: Column
) -> Column:
    """A column computed from about a megabyte of texts at a time. Null counts as empty."""

    def in_turn(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[rows]) for rows in _chunk_slices(texts)])

    return F.arrow_udf(in_turn, dtype)(F.coalesce(text, F.lit("")))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        yield from (batch[rows] for rows in _chunk_slices(batch["text"], chunk_bytes))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no key's rows are parted."""
    held = []
    for batch in batches:
        keys = numbers(batch[key])
        last_group = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group:
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column without nulls as a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def binary_to_numpy(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text or binary column without nulls."""
    array = _combine_chunks(column.cast(pa.large_binary()))
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = array.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_to_numpy(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an array column without nulls."""
    array = _combine_chunks(column)
    return numbers(array.flatten()), lengths_to_offsets(numbers(array.value_lengths()))


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`byte_lists`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`number_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_records(records: np.ndarray, targets: np.ndarray) -> pa.Table:
    """One row of ``PACKETS`` per target, holding all the fixed-size records bound for it.

    A shuffle moves tiny records much faster this way than as rows of their own.
    """
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    starts, counts = runs(targets[order])
    data = records.take(order).view(np.uint8)
    offsets = lengths_to_offsets(counts) * records.itemsize
    return pa.table(
        {
            "target": targets[order[starts]].astype(np.int64),
            "records": binary_column(data, offsets),
        }
    )


def unpack_records(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """The records in rows of ``PACKETS``."""
    return binary_to_numpy(packets["records"])[0].view(dtype)


def _chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    starts, counts = runs(
        lengths_to_offsets(numbers(pc.binary_length(texts)))[:-1] // chunk_bytes
    )
    return [
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
