"""Cluster shingle sets by Jaccard similarity, using MinHash LSH followed by exact comparison.

A *unit* is a distinct shingle set with a 64-bit ID. Units that match on an entire band share a
bucket. Buckets are compared in tiles of bounded size, and each tile emits only a spanning forest of
its edges. The resulting clusters are the same as if every colliding pair had been compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import (
    PACKET_SCHEMA,
    binary_to_numpy,
    list_to_numpy,
    numbers,
    pack_records,
    unpack_records,
    rebatch_by_key,
)
from courselake.llm.components import EDGE_SCHEMA, find_components, build_star_edges
from courselake.llm.corpus import checkpoint
from courselake.operators.joins import lookup_join
from courselake.operators.sizing import get_shuffle_partitions

_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("unit", "<i8")])
_ENTRIES_PER_TASK = 2**19
_PAIRS_PER_STEP = 2**19
_SHINGLES_PER_STEP = 2**12


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 40
) -> tuple[int, int]:
    """Return the band count and rows per band that achieve ``recall`` at similarity ``threshold``.

    Uses as many rows per band as ``max_hashes`` allows, to reduce false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")

    def min_bands(rows: int) -> int:
        return math.ceil(
            math.log1p(-recall) / math.log1p(-min(threshold**rows, recall))
        )

    rows = max(
        (n for n in range(1, max_hashes + 1) if n * min_bands(n) <= max_hashes),
        default=1,
    )
    return min_bands(rows), rows


def band_keys(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return ``bands`` bucket keys for each range of hashed shingles. Ranges must be non-empty."""
    hashes32 = np.append(shingles, np.uint64(0)).astype(np.uint32)
    bounds = np.column_stack([starts, ends]).ravel()
    permutations = (
        np.random.default_rng(0).integers(2**32, size=(bands, rows), dtype=np.uint32)
        | 1
    )
    keys = np.empty((len(starts), bands), np.uint64)
    for band, multipliers in enumerate(permutations):
        key = np.full(len(starts), band << 32, np.uint64)
        for multiplier in multipliers:
            key = arrays.mix64(
                key + np.minimum.reduceat(hashes32 * multiplier, bounds)[::2]
            )
        keys[:, band] = key
    return keys


def find_colliding_units(
    signatures: DataFrame, bands: int, tile_units: int
) -> DataFrame:
    """Return ``bucket``, ``unit`` and ``size`` for buckets with multiple units, checkpointed.

    ``signatures`` has ``unit`` and ``keys`` (its :func:`band_keys` as bytes) and may contain
    duplicates. Small buckets with identical members are deduplicated across bands.
    """
    tasks = max(
        signatures.count() * bands // _ENTRIES_PER_TASK,
        get_shuffle_partitions(signatures),
    )
    entries = checkpoint(
        signatures.select("unit", "keys")
        .mapInArrow(partial(_partition_entries, bands, tasks), PACKET_SCHEMA)
        .groupBy("target")
        .applyInArrow(
            lambda packets: _find_colliding_entries(packets, tasks),
            "bucket long, unit long",
        )
        .distinct()
    )
    size = F.col("size")
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor("unit").alias("members"))
        .groupBy(
            "size",
            F.when(size > tile_units, F.col("bucket")).otherwise(F.col("members")),
        )
        .agg(F.min("bucket").alias("bucket"))
    )
    return checkpoint(
        lookup_join(
            entries, checkpoint(buckets.select("bucket", size)), ["bucket"], "inner"
        )
    )


def cluster_units(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, tile_units: int
) -> DataFrame:
    """Return each matched ``unit`` with its ``cluster``, checkpointed.

    ``members`` comes from :func:`find_colliding_units`, and ``shingle_sets`` has each unit's
    distinct ``shingles``. Large buckets are first split into tiles, differently in each band,
    which is enough to connect a large group of similar units. Only units left outside a bucket's
    largest cluster are then compared against the entire bucket.
    """
    is_small = F.col("size") <= tile_units
    small_buckets = members.filter(is_small)
    large_buckets = members.filter(~is_small)
    has_large_buckets = not large_buckets.isEmpty()
    if has_large_buckets:
        large_buckets = checkpoint(
            large_buckets.join(
                _find_unmatchable_units(large_buckets, shingle_sets, threshold),
                "unit",
                "anti",
            )
        )
    tile = F.xxhash64("bucket", _hash_part_id("size", tile_units)).alias("tile")
    clusters = _build_clusters(
        _find_similarity_edges(
            small_buckets.unionByName(large_buckets).select(tile, "unit"),
            shingle_sets,
            threshold,
        )
    )
    if (
        has_large_buckets
        and not (
            tiles := _build_cross_cluster_tiles(large_buckets, clusters, tile_units)
        ).isEmpty()
    ):
        clusters = _build_clusters(
            _find_similarity_edges(tiles, shingle_sets, threshold).union(clusters)
        )
    return clusters


def _partition_entries(
    bands: int, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition entries by bucket, emitting one per bucket per batch to avoid skew.

    Collisions within a batch need no further check, so they go to separate targets >= ``tasks``.
    """
    for batch in batches:
        units, rows = np.unique(numbers(batch["unit"]), return_index=True)
        keys = (
            binary_to_numpy(batch["keys"])[0]
            .view(np.int64)
            .reshape(-1, bands)[rows]
            .ravel()
        )
        order = np.argsort(keys)
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["bucket"], entries["unit"] = keys[order], units[order // bands]
        starts, counts = arrays.runs(entries["bucket"])
        first_entries = entries.take(starts)
        collisions = entries.compress(np.repeat(counts > 1, counts))
        yield from pack_records(
            first_entries, first_entries["bucket"] % tasks
        ).to_batches()
        yield from pack_records(
            collisions, tasks + collisions["unit"] % tasks
        ).to_batches()


def _find_colliding_entries(packets: pa.Table, tasks: int) -> pa.Table:
    entries = unpack_records(packets, _ENTRY_DTYPE)
    if packets["target"][0].as_py() < tasks:
        entries = entries.take(np.argsort(entries["bucket"]))
        starts, counts = arrays.runs(entries["bucket"])
        min_unit, max_unit = (
            op.reduceat(entries["unit"], starts) for op in (np.minimum, np.maximum)
        )
        entries = entries.compress(np.repeat(min_unit < max_unit, counts))
    return pa.table(
        {name: np.ascontiguousarray(entries[name]) for name in _ENTRY_DTYPE.names}
    )


def _find_unmatchable_units(
    large_buckets: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return units in large buckets that have too many unshared shingles to reach ``threshold``.

    These are different texts containing one common passage, so they collide but cannot match.
    """
    exploded = shingle_sets.join(large_buckets, "unit", "semi").select(
        "unit", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("unit").alias("unit"),
        F.min("size").alias("size"),
    )
    unshared_counts = frequencies.filter("holders = 1").groupBy("unit", "size").count()
    max_similarity = (F.col("size") - F.col("count")) / F.col("size")
    return unshared_counts.filter(max_similarity < threshold).select("unit")


def _part_count(count_col: str, tile_units: int) -> Column:
    return F.ceil(F.col(count_col) / tile_units)


def _hash_part_id(count_col: str, tile_units: int) -> Column:
    return F.pmod(F.xxhash64("bucket", "unit"), _part_count(count_col, tile_units))


def _build_cross_cluster_tiles(
    large_buckets: DataFrame, clusters: DataFrame, tile_units: int
) -> DataFrame:
    """Build tiles pairing each unit outside its bucket's largest cluster with the entire bucket."""
    assignments = large_buckets.drop("size").join(clusters, "unit", "left")
    assignments = checkpoint(
        assignments.withColumn("cluster", F.coalesce("cluster", "unit"))
    )
    bucket_stats = (
        assignments.groupBy("bucket", "cluster")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "cluster"))["cluster"].alias("largest"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    members = lookup_join(
        assignments,
        checkpoint(bucket_stats.filter("outsiders > 0")),
        ["bucket"],
        "inner",
    )

    def explode_part_ids(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), _part_count(count_col, tile_units) - 1)
        )

    row_units = members.filter("cluster != largest").withColumns(
        {
            "row": _hash_part_id("outsiders", tile_units),
            "column": explode_part_ids("size"),
        }
    )
    column_units = members.withColumns(
        {
            "row": explode_part_ids("outsiders"),
            "column": _hash_part_id("size", tile_units),
        }
    )
    tile = F.xxhash64("bucket", "row", "column").alias("tile")
    return checkpoint(
        row_units.unionByName(column_units).select(tile, "unit").distinct()
    )


def _find_similarity_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    return checkpoint(
        tiles.join(shingle_sets, "unit")
        .repartition(get_shuffle_partitions(tiles), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_spanning_edges, threshold), EDGE_SCHEMA)
    )


def _build_clusters(edges: DataFrame) -> DataFrame:
    return checkpoint(find_components(edges).toDF("unit", "cluster"))


def _spanning_edges(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        units, unit_indices = np.unique(numbers(batch["unit"]), return_inverse=True)
        roots = np.arange(len(units))
        for left_rows, right_rows in _find_similar_pairs(batch, threshold):
            arrays.union_sets(roots, unit_indices[left_rows], unit_indices[right_rows])
        yield build_star_edges(units, roots)


def _find_similar_pairs(
    batch: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    """Yield chunks of row pairs that share a tile and have Jaccard similarity >= ``threshold``."""
    shingles, offsets = list_to_numpy(batch["shingles"])
    sizes = np.diff(offsets)
    pairs = [np.zeros((2, 0), np.int64)]
    num_compared = 0
    for start, count in zip(
        *(part.tolist() for part in arrays.runs(numbers(batch["tile"])))
    ):
        set_sizes = sizes[start : start + count]
        intersections = _intersection_sizes(
            shingles[offsets[start] : offsets[start + count]], set_sizes
        )
        similarity = intersections / (set_sizes + set_sizes[:, None] - intersections)
        pairs.append(start + np.array(np.nonzero(similarity >= threshold)))
        num_compared += count**2
        if num_compared > _PAIRS_PER_STEP:
            yield np.hstack(pairs)
            pairs, num_compared = pairs[:1], 0
    yield np.hstack(pairs)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets."""
    if len(sizes) == 2:
        ordered = np.sort(shingles)
        return np.array([[0, np.count_nonzero(ordered[1:] == ordered[:-1])], [0, 0]])
    order = np.argsort(shingles)
    _, counts = arrays.runs(shingles[order])
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[np.repeat(counts > 1, counts)]]
    offsets = arrays.lengths_to_offsets(counts[counts > 1])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(offsets) - 1, _SHINGLES_PER_STEP):
        bounds = offsets[start : start + _SHINGLES_PER_STEP + 1]
        incidence = np.zeros((len(sizes), len(bounds) - 1), np.float32)
        incidence[rows[bounds[0] : bounds[-1]], arrays.parent_indices(bounds)] = 1
        intersections += incidence @ incidence.T
    return intersections
