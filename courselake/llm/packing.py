"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces of equal length are interchangeable, as are sequences with equal free
space. The packing plan for the whole corpus is therefore computed from a length histogram, whose
size depends only on the capacity. Each piece is then placed by its rank among pieces of its length.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import chunk_batches
from courselake.llm.corpus import checkpoint, select_texts
from courselake.llm.tokenizing import Encoder, id_columns
from courselake.operators.ordered import add_row_number
from courselake.operators.sizing import repartition_small_input

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)


class Placement(NamedTuple):
    """Assigns pieces of one length, ranked in ``[first_rank, end_rank)``, to consecutive sequences
    from ``first_sequence``. Each sequence gets ``each`` pieces, starting at offset ``used``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    used: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split after every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids_crc32`` and ``ids``. Rows
    with a null or duplicate ID are kept. A null or empty text produces only the EOS token.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = Encoder(docs.sparkSession, tokenizer_path, eos_id)
    return repartition_small_input(select_texts(docs)).mapInArrow(
        partial(_tokenize_and_split, encoder, capacity), _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    placed in ID order. Only those three columns are sorted; the rest are joined back afterwards.
    """
    payload = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("own"))
    rows = checkpoint(payload.withColumn("row", F.monotonically_increasing_id()))
    keys = rows.select("row", "own.length", "own.doc_id", "own.piece")
    plan = best_fit_decreasing(
        dict(keys.groupBy("length").count().take(capacity + 1)), capacity
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )
    relative_rank = F.col("rank") - 1 - F.col("first_rank")
    assignments = (
        add_row_number(keys, ["length"], ["doc_id", "piece", "row"])
        .join(F.broadcast(placements), "length")
        .filter((relative_rank >= 0) & (F.col("rank") <= F.col("end_rank")))
        .select(
            "row",
            (F.col("first_sequence") + F.floor(relative_rank / F.col("each"))).alias(
                "sequence_id"
            ),
            (F.col("used") + relative_rank % F.col("each") * F.col("length")).alias(
                "offset"
            ),
        )
    )
    return rows.join(assignments, "row").select("own.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets`` arrays."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[Placement]:
    """Assign each piece, longest first, to the open sequence where it leaves the least free space.

    A sequence that receives a piece remains the best fit until the next no longer fits, so one
    tree lookup covers a whole run of equal-length pieces. Each length splits only a few runs of
    sequences and otherwise halves a run's free space, so the plan has O(capacity log capacity) rows.
    """
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    sequences = OpenSequences(capacity)
    next_id = 0
    plan = []
    for length in sorted(length_counts, reverse=True):
        rank = 0
        while remaining := length_counts[length] - rank:
            free_space = sequences.tightest(length)
            if free_space is None:
                free_space = capacity
                run = range(next_id, next_id - (-remaining // (capacity // length)))
                next_id = run.stop
            else:
                run = sequences.take(free_space)
            per_sequence = min(free_space // length, remaining)
            num_filled = min(len(run), remaining // per_sequence)
            end_rank = rank + num_filled * per_sequence
            plan.append(
                Placement(
                    length, rank, end_rank, run[0], per_sequence, capacity - free_space
                )
            )
            sequences.put(free_space - per_sequence * length, run[:num_filled])
            sequences.put(free_space, run[num_filled:])
            rank = end_rank
    return plan


class OpenSequences:
    """Runs of sequence IDs, indexed by free space in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or ``None``, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def take(self, free_space: int) -> range:
        """Remove and return a run of sequences with the given free space."""
        run = self._runs[free_space].pop()
        self._update(free_space)
        return run

    def put(self, free_space: int, run: range) -> None:
        """Add a run of sequences with the given free space."""
        if run and free_space:
            self._runs[free_space].append(run)
            self._update(free_space)

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _tokenize_and_split(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        token_ids, offsets = encoder.encode(chunk["text"])
        counts = -(-np.diff(offsets) // capacity)
        row = np.repeat(np.arange(len(counts)), counts)
        piece = arrays.concat_ranges(0, counts)
        bounds = np.append(offsets[row] + piece * capacity, len(token_ids))
        metadata = {
            "doc_id": chunk["doc_id"].take(row),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": np.diff(bounds),
        }
        yield pa.record_batch(metadata | id_columns(token_ids, bounds))
