"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised separately, and the pair of centroids is its *cell* (Babenko and
Lempitsky, "The Inverted Multi-Index", 2012). A query's distance to a cell, here the negative inner
product, is the sum of its distances to the two centroids, so a heap can yield cells nearest first
without a full scan. Their entries are then reranked using the original vectors.

Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the ID is null, or if the
embedding is null, is all zeros, has a null or non-finite component, or differs from the most common
length. Rows are deduplicated by ID, keeping the first embedding in sort order.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import list_column, list_to_numpy, numbers
from courselake.llm.corpus import checkpoint
from courselake.llm.fitting import bounded_sample
from courselake.operators.ranking import top_n_per_group

_ROWS_PER_CELL = 16
_MAX_CENTROIDS = 1024
_KMEANS_STEPS = 10
_ROWS_PER_STEP = 4096
_MIN_SHARD_ROWS = 1024
_RESULT_SCHEMA = (
    "query_id long, vec_id array<long>, score array<double>, cell array<int>"
)


@dataclass(frozen=True)
class Cells:
    """Index metadata: centroids for each half, row counts per cell and the target shard size."""

    centroids: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    shard_rows: int

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the distances from each half of the query to that half's centroids."""
        return [
            -(codebook @ half)
            for codebook, half in zip(self.centroids, np.array_split(query, 2))
        ]

    def nearest(self, query: np.ndarray, candidates: int) -> np.ndarray:
        """Return non-empty cells in order of summed distance until they cover ``candidates`` rows.

        A cell is pushed onto the heap when its predecessor in its row or first column is popped.
        """
        row_dists, col_dists = self.distances(query)
        rows = np.argsort(row_dists)
        columns = np.argsort(col_dists)
        row_dists = row_dists[rows].tolist()
        col_dists = col_dists[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        visited = []
        counts = memoryview(self.counts)
        while heap and candidates > 0:
            _, row, column = heapq.heappop(heap)
            cell = rows[row] + columns[column]
            if counts[cell]:
                visited.append(cell)
                candidates -= counts[cell]
            if column + 1 < len(col_dists):
                heapq.heappush(
                    heap, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(heap, (row_dists[row + 1] + col_dists[0], row + 1, 0))
        return np.array(visited, np.int32)

    def shards(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's first shard and shard count. Small cells share a shard."""
        first_shard = arrays.lengths_to_offsets(self.counts)[:-1] // self.shard_rows
        return first_shard, -(-self.counts // self.shard_rows)


class MultiIndex:
    """An index of all valid vectors. Entries are stored in the shared checkpoint directory."""

    def __init__(
        self, vectors: DataFrame, sample_rows: int = 20_000, shard_rows: int = 2**15
    ):
        """Fit the centroids on at most ``sample_rows`` vectors, and index every vector."""
        valid = checkpoint(_filter_valid_vectors(vectors))
        lengths = valid.groupBy(F.size("embedding").alias("length")).count()
        self.dimension, self.size = lengths.orderBy(
            F.desc("count"), "length"
        ).first() or (2, 0)
        valid = valid.filter(F.size("embedding") == self.dimension)
        sample = _embedding_matrix(
            bounded_sample(valid, "vec_id", sample_rows).toArrow(), self.dimension
        )
        num_centroids = min(math.isqrt(self.size // _ROWS_PER_CELL) + 1, _MAX_CENTROIDS)
        centroids = tuple(
            _kmeans(half, num_centroids) for half in np.array_split(sample, 2, axis=1)
        )
        self._entries = checkpoint(
            valid.mapInArrow(
                partial(_assign_cells, centroids),
                "vec_id long, embedding array<double>, cell int",
            )
        )
        nonempty_cells = self._entries.groupBy("cell").count().toArrow()
        counts = np.zeros(num_centroids**2, np.int64)
        counts[numbers(nonempty_cells["cell"])] = numbers(nonempty_cells["count"])
        rows_per_core = (
            self.size // vectors.sparkSession.sparkContext.defaultParallelism
        )
        self.cells = Cells(
            centroids, counts, min(shard_rows, max(rows_per_core, _MIN_SHARD_ROWS))
        )

    def search(
        self, queries: DataFrame, k: int, candidates: int, block_queries: int = 2**12
    ) -> DataFrame:
        """Find each query's top ``k`` among at least ``candidates`` rows from its nearest cells.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``; ties go to
        the smaller ID. The row with the query's own ID is excluded. Each task holds one shard
        and about ``block_queries`` queries, regardless of cell skew.
        """
        cells = self.cells
        queries = checkpoint(self._queries(queries))
        num_blocks = queries.count() // block_queries + 1
        probes = (
            queries.repartition(
                max(num_blocks, queries.sparkSession.sparkContext.defaultParallelism)
            )
            .mapInArrow(
                partial(_probe, cells, max(candidates, k + 1)),
                "vec_id long, embedding array<double>, shard long, cells array<int>",
            )
            .withColumn(
                "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
            )
        )
        entries = self._entries.mapInArrow(
            partial(_assign_shards, cells),
            f"{self._entries.schema.toDDL()}, shard long",
        ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        cogrouped = probes.groupBy("shard", "block").cogroup(
            entries.groupBy("shard", "block")
        )
        return _merge_top_k(
            cogrouped.applyInArrow(lambda a, b: _rerank(a, b, k), _RESULT_SCHEMA), k
        ).drop("cell")

    def candidates_for(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> int:
        """Estimate the ``candidates`` needed for ``recall``, using brute force on a query sample."""
        sample = bounded_sample(
            self._queries(queries), "vec_id", sample_queries
        ).toArrow()
        ground_truth = self._brute_force(sample, k).toArrow()
        depths = []
        for query_id, query in zip(
            numbers(sample["vec_id"]), _embedding_matrix(sample, self.dimension)
        ):
            distances = np.add.outer(*self.cells.distances(query)).ravel()
            order = np.argsort(distances)
            target_dists = distances[
                numbers(ground_truth["cell"])[
                    numbers(ground_truth["query_id"]) == query_id
                ]
            ]
            cumulative_rows = arrays.lengths_to_offsets(self.cells.counts[order])
            depths.extend(
                cumulative_rows[
                    np.searchsorted(distances[order], target_dists, "right")
                ]
            )
        return int(np.quantile(depths or [0], recall, method="higher"))

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, k: int, sample_queries: int = 256
    ) -> float:
        """Return the recall@k of ``results``, on a query sample drawn separately from tuning."""
        sample = bounded_sample(
            self._queries(queries), "vec_id", sample_queries, seed=1
        )
        ground_truth = self._brute_force(sample.toArrow(), k).select(
            "query_id", "vec_id"
        )
        hits = ground_truth.join(results, ["query_id", "vec_id"], "left")
        return hits.agg(
            F.coalesce(F.avg(F.isnotnull("rank").cast("int")), F.lit(1.0))
        ).first()[0]

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimension
        )

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(sample, batch, k).to_batches()

        return _merge_top_k(self._entries.mapInArrow(score_batches, _RESULT_SCHEMA), k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and search at the target ``recall``; see :meth:`MultiIndex.search`."""
    index = MultiIndex(vectors)
    return index.search(queries, k, index.candidates_for(queries, k, recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid = rows.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dimension: int = -1
) -> np.ndarray:
    return list_to_numpy(rows["embedding"])[0].reshape(len(rows), dimension)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _ROWS_PER_STEP + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    if not points.size:
        return np.zeros((num_centroids, points.shape[1]))
    seeds = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = seeds[np.arange(num_centroids) % len(seeds)]
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        starts, sizes = arrays.runs(labels[order])
        centroids[labels[order[starts]]] = (
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
    return centroids


def _assign_cells(
    centroids: tuple[np.ndarray, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, column = map(
            _nearest_centroids,
            np.array_split(_embedding_matrix(batch), 2, axis=1),
            centroids,
        )
        yield batch.append_column(
            "cell", pa.array(row * len(centroids[1]) + column, pa.int32())
        )


def _assign_shards(
    cells: Cells, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard, shard_counts = cells.shards()
    for batch in batches:
        cell = numbers(batch["cell"])
        salt = arrays.mix64(numbers(batch["vec_id"])).view(np.int64)
        yield batch.append_column(
            "shard", pa.array(first_shard[cell] + salt % shard_counts[cell])
        )


def _probe(
    cells: Cells, candidates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, listing the cells to rerank in that shard."""
    first_shard, shard_counts = cells.shards()
    for batch in batches:
        for row, query in enumerate(_embedding_matrix(batch)):
            probed_cells = cells.nearest(query, candidates)
            shards = arrays.concat_ranges(
                first_shard[probed_cells], shard_counts[probed_cells]
            )
            order = np.argsort(shards)
            starts, sizes = arrays.runs(shards[order])
            cells_by_shard = np.repeat(probed_cells, shard_counts[probed_cells])[order]
            probes = batch.take(np.full(len(starts), row))
            probes = probes.append_column("shard", pa.array(shards[order[starts]]))
            yield probes.append_column(
                "cells", list_column(cells_by_shard, arrays.lengths_to_offsets(sizes))
            )


def _rerank(queries: pa.Table, entries: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Return each query's top ``k`` entries, restricted to its ``cells`` if that column exists."""
    entries = entries.sort_by("cell")
    ids = numbers(entries["vec_id"])
    cell = numbers(entries["cell"])
    queries = queries if len(entries) else queries[:0]
    top_rows, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    if len(queries):
        vectors = _embedding_matrix(entries)
        for query_id, query, rows in zip(
            numbers(queries["vec_id"]),
            _embedding_matrix(queries),
            _candidate_rows(queries, cell),
        ):
            rows = rows[ids[rows] != query_id]
            # Unlike matmul, einsum gives identical vectors identical scores at any row position.
            score = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
            if len(rows) > k:
                is_top_k = score >= np.partition(score, -k)[-k]
                rows, score = rows[is_top_k], score[is_top_k]
            top_rows.append(rows[np.lexsort((ids[rows], -score))[:k]])
            # Sum from left to right so that the reported scores are reproducible across machines.
            scores.append(
                np.cumsum(vectors[top_rows[-1]] * query, axis=1)[:, -1].copy()
            )
    offsets = arrays.lengths_to_offsets(
        np.array([len(rows) for rows in top_rows[1:]], np.int64)
    )
    top_rows = np.concatenate(top_rows)
    results = {
        "vec_id": ids[top_rows],
        "score": np.concatenate(scores),
        "cell": cell[top_rows],
    }
    columns = {name: list_column(values, offsets) for name, values in results.items()}
    return pa.table({"query_id": queries["vec_id"]} | columns)


def _candidate_rows(
    queries: pa.Table, sorted_cells: np.ndarray
) -> Iterator[np.ndarray]:
    if "cells" not in queries.column_names:
        yield from [np.arange(len(sorted_cells))] * len(queries)
        return
    offsets = np.searchsorted(sorted_cells, np.arange(sorted_cells[-1] + 2))
    for probed_cells in queries["cells"]:
        starts, ends = offsets.take(
            numbers(probed_cells.values) + [[0], [1]], mode="clip"
        )
        yield arrays.concat_ranges(starts, ends - starts)


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    rows = partial_results.select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score", "cell"))
    )
    top_k = top_n_per_group(rows, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score", "cell")
