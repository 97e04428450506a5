"""Connected components of a graph held as DataFrames.

Edges are rewired towards the smallest vertex of their neighbourhood, first
over all neighbours and then over the smaller ones, until every vertex points
straight at the smallest vertex of its component.  The number of rounds grows
with the logarithm of the number of vertices, not with the graph's diameter,
and a vertex with very many edges never has them gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.session import checkpoint_root


def component_roots(edges: DataFrame) -> DataFrame:
    """``id, root`` for every vertex of ``edges`` (``src``, ``dst``, undirected).

    ``root`` is the smallest vertex of the component.  Vertices that only
    have an edge to themselves, or none, are left out.  Each round's edges are
    checkpointed; the loop ends only when a round changes nothing.
    """
    checkpoint_root(edges.sparkSession)
    # every edge points from the larger vertex (src) to the smaller one (dst)
    edges = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    state = _fingerprint(edges)
    while True:
        edges = _point_to_smallest(_point_larger_neighbours(edges)).checkpoint()
        previous, state = state, _fingerprint(edges)
        if state == previous:
            return edges.select(F.col("src").alias("id"), F.col("dst").alias("root")).unionByName(
                edges.select(F.col("dst").alias("id"), F.col("dst").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.bit_xor(F.xxhash64("dst", "src"))).first())


def _point_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return (both.join(smallest, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return (edges.join(smallest, "src").where(F.col("dst") != F.col("low"))
            .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .unionByName(smallest.select("src", F.col("low").alias("dst"))).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest label in its component.

    ``vertices``: ``id`` and ``label`` (NULL for vertices that carry no label
    of their own).  ``edges``: ``src``, ``dst`` (undirected).  Returns
    ``id, component`` where ``component`` is the smallest non-NULL label
    reachable from the vertex.
    """
    labels = vertices.groupBy("id").agg(F.min("label").alias("label"))
    ids = labels.select("id").unionByName(edges.select(F.col("src").alias("id"))) \
        .unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    placed = (ids.join(component_roots(edges), "id", "left").join(labels, "id", "left")
              .select("id", "label", F.coalesce("root", "id").alias("root")).checkpoint())
    lowest = placed.groupBy("root").agg(F.min("label").alias("component"))
    return placed.join(lowest, "root").select("id", "component")
