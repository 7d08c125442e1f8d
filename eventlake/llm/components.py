"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventlake.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or other) neighbours on its smallest neighbour, itself included."""
    both = links.select("a", "b") if not larger else links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    hung = both.join(least, "a").where(F.col("b") > F.col("a")) if larger else both.join(least, "a")
    hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung if larger else hung.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Alternates large and small stars until every node hangs on its root; the number of passes
    grows with the logarithm of the longest path. Each pass is written to the shared folder.
    """
    order = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = stored(order(links), "links")
    before, now = None, state(links)
    while now != before and now[0]:
        links = stored(order(_stars(stored(order(_stars(links, larger=True)), "links"), larger=False)), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
