"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.session import staged


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node reachable.

    Alternates the large-star and small-star steps: each node's larger (then smaller)
    neighbours are linked to its smallest neighbour.  The edge count never grows, no node's
    neighbours are gathered, and the rounds grow with the logarithm of the longest chain.
    Rows with a NULL end or equal ends are ignored.
    """
    def star(found: DataFrame, both: bool) -> DataFrame:
        rows = found.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        if both:
            rows = rows.unionByName(rows.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = rows.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        linked = rows.join(least, "u")
        if both:
            out = linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.where("a <> b").distinct()

    def mark(found: DataFrame):
        return found.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = staged(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = mark(links)
    for _ in range(max_rounds):
        links = staged(star(star(links, True), False), "links")
        now = mark(links)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
