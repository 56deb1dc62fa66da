"""Chain resolution and connected components in a logarithmic number of joins.

Edges are rows with non-null ``source`` and ``target``. Each iteration is materialized, and
high-degree nodes are joined with :func:`lookup_join`, so no task holds an entire neighbourhood.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import lookup_join
from courselake.operators.relational import union_all
from courselake.sources.scratch import materialize, materialize_result


def follow_chains(edges: DataFrame, max_hops: int) -> DataFrame:
    """Resolve each source, which must have a single outgoing edge, to the end of its chain.

    Returns ``source``, the final ``target`` and ``hops``. The last two are null if the chain
    exceeds ``max_hops``, as in a cycle. Uses pointer jumping: each iteration doubles the distance
    covered and extends only the unresolved paths.
    """
    active = materialize(edges.select("source", "target", F.lit(1).alias("hops")))
    resolved, hop_limit = [], 1
    while hop_limit <= max_hops and not active.isEmpty():
        successors = union_all([active, *resolved]).toDF(
            "target", "next_target", "next_hops"
        )
        extended = materialize(
            lookup_join(active, successors, ["target"]).select(
                "source",
                F.coalesce("next_target", "target").alias("target"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            )
        )
        hop_limit *= 2
        resolved.append(extended.filter(F.col("hops") < hop_limit))
        active = extended.filter(F.col("hops") == hop_limit)
    within_max_hops = F.col("hops") <= max_hops
    return union_all([active, *resolved]).withColumns(
        {name: F.when(within_max_hops, F.col(name)) for name in ("target", "hops")}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its undirected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until the graph is a star forest.
    """
    oriented_edges = materialize(_orient_edges(edges, "source", "target"))
    if not _is_star_forest(oriented_edges):
        oriented_edges = materialize_result(
            edges.sparkSession, partial(_contract_to_stars, oriented_edges)
        )
    nodes = edges.select(F.explode(F.array("source", "target")).alias("node"))
    self_loops = nodes.withColumn("root", F.col("node"))
    return (
        oriented_edges.unionByName(self_loops)
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )


def _contract_to_stars(ties: DataFrame) -> DataFrame:
    while True:
        ties = materialize(_small_star(materialize(_large_star(ties))))
        if _is_star_forest(ties):
            return ties


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return oriented_edges.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(ties: DataFrame) -> DataFrame:
    return ties.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(ties: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(ties).withColumnRenamed("node", "root")
    joined = lookup_join(ties, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(ties: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = F.col("root") == F.col("lowest")
    joined = lookup_join(ties, _min_neighbours(ties), ["node"]).withColumn(
        "member", F.when(is_min_neighbour, F.col("node")).otherwise(F.col("root"))
    )
    return _orient_edges(joined, "member", "lowest")


def _is_star_forest(ties: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = ties.select(
        F.posexplode(F.array("root", "node")).alias("is_higher", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_higher").alias("has_lower"), F.count("*").alias("ties")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("ties") > 1)).isEmpty()
