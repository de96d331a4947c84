"""Connected components of an edge table, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlens.sources.sinks import checkpointed


def _state(edges: DataFrame) -> tuple:
    """A summary that changes whenever the set of edges changes."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its least node.

    Alternates large-star and small-star steps: each node's larger neighbours, then its
    smaller ones, are tied to the least node it knows. A node's neighbours are never
    gathered; the least one is a partial aggregate, so a hub's edges spread over all
    tasks. The number of rounds grows with the logarithm of the longest path. Each
    round's edges go to the shared checkpoint folder.

    Loops and edges with a null end are ignored; no edges give no rows.
    """
    edges = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while state != (new := _state(edges)):
        state = new
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(small.union(least).distinct())
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
