"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the component's least node.

    Each pass joins every node's larger neighbours to its least neighbour, then its smaller
    ones, until all links point at roots; a few passes do even for long chains, and links
    that point at roots from the start take none.  Nodes linked only to themselves are left
    out.  The least neighbours are stored before they are joined: Spark then broadcasts them
    if they are few, and otherwise splits the links of a node that has very many.
    """
    links = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "distinct-links")
    while not _point_at_roots(links):
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        large = stored(both.join(least, "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "larger-neighbours")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        links = stored(large.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b")).distinct(), "links")
    pairs = F.explode(F.array("a", "b")).alias("node")
    return links.select(pairs, F.col("b").alias("root")).distinct()


def _point_at_roots(links: DataFrame) -> bool:
    """Whether every node has one target, where targets count as their own."""
    targets = links.union(links.select("b", "b")).groupBy("a").agg(
        (F.min("b") < F.max("b")).alias("several"))
    return not targets.agg(F.max("several")).first()[0]
