"""Connected components of a graph whose edges are rows, by alternating star contractions.

Large-star links every larger neighbour of a node to the smallest one; small-star
does the same for the smaller neighbours.  The number of edges never grows, and the
graph turns into one star per component in a logarithmic number of steps.  Every
step is two aggregations and joins, so neither a component nor a hub has to fit in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.session import materialize


def _hook(pairs: DataFrame) -> DataFrame:
    """Link each neighbour ``v`` of ``u``, and ``u`` itself, to the smallest of them all."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _hook(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    hooked = _hook(down)
    links = hooked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
        hooked.select("u", F.col("m").alias("v")))
    return links.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(u, v)`` of longs -> ``(node, root)``: each linked node with the smallest node of its component.

    Nodes without an edge to another node are absent; null ends, loops and repeated edges are ignored.
    """
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), "edges")
    seen = None
    while True:
        # The stars are final when a step changes nothing: compare an order-free digest of the edges.
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == seen or not digest[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        seen = digest
        edges = materialize(_small_star(_large_star(edges)), "edges")
