"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` with the least neighbour ``m`` of ``u``.

    The minimum is combined before the shuffle and joined back, so a node with
    very many edges is never gathered in one task.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u")


def component_ids(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge table.

    ``component`` is the smallest node that can be reached.  Edges are undirected;
    repeated edges, loops and edges with a null end change nothing, and nodes
    with no other edge are left out.  The graph is turned into stars around the
    smallest nodes by alternating two steps: larger neighbours are linked to the
    least neighbour, then smaller ones are.  The number of passes grows with the
    logarithm of the longest path.
    """
    current = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.isnull(a).alias("x"), F.isnull(b).alias("y"))
        .where("u <> v AND NOT x AND NOT y")
        .select("u", "v")
        .distinct(),
        "edges",
    )
    state = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            _with_least(both)
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        )
        smaller = (
            _with_least(larger.distinct())
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
        )
        current = stored(smaller, "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def with_roots(components: DataFrame) -> DataFrame:
    """``component_ids`` output with a row for each smallest node itself."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return components.union(roots)
