"""Connected components for graphs with 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courselake.llm.arrays import union_sets
from courselake.llm.batches import numbers
from courselake.llm.corpus import checkpoint
from courselake.operators.graph import connected_components

EDGE_SCHEMA = "source long, target long"


def find_components(edges: DataFrame, links_per_task: int = 2**19) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` should already be materialized. Each task first contracts a bounded subset of the
    edges into star graphs, which eliminates most of the subsequent join iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= links_per_task:
                yield _contract_edges(pa.concat_batches(pending))
                pending = []
        if pending:
            yield _contract_edges(pa.concat_batches(pending))

    coalesced = edges.coalesce(edges.count() // links_per_task + 1)
    return connected_components(
        checkpoint(coalesced.mapInArrow(contract_partition, EDGE_SCHEMA))
    )


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. ``roots`` holds indices into ``nodes``."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"source": nodes[non_roots], "target": nodes[roots[non_roots]]}
    )


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [numbers(column) for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints.reshape(2, -1))
    return build_star_edges(nodes, roots)
