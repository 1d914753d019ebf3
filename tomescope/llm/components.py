"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.sources.tables import write_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``; the component is its smallest id.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node it knows.  The number
    of steps grows with the logarithm of the longest chain.  Each step only takes
    minima and joins them back, so a node with very many links is spread over
    tasks.  Steps are written to ``folder``, which every executor must reach.
    """

    def relink(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else both.filter("b < a")
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        linked = near.join(least, "a").filter("b > a" if larger else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.filter("a <> m").select("a", F.col("m").alias("b"))
        return (linked if larger else linked.union(own)).filter("a <> b").distinct()

    # Every link points from its larger to its smaller end.
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    state, step = None, 0
    while True:
        edges = write_table(relink(relink(edges, larger=True), larger=False), f"{folder}/step-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, step = now, step + 1
    nodes = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b")).distinct()
