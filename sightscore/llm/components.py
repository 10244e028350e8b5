"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightscore.llm.common import stored


def _order(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``root``, where nodes have equal roots exactly if they
    are connected. Each round points every node at its smallest neighbour, in
    an order made by hashing so that long chains shrink quickly, replaces nodes
    by what they point at, and drops links that became loops. When none are
    left, the pointers are followed back. Only counts reach the driver.
    """
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(_order("b")).alias("low"))
        points = stored(
            lowest.select(
                F.col("a").alias("node"), F.when(F.col("low") < _order("a"), F.col("low.node")).otherwise(F.col("a")).alias("root")
            ),
            "pointers",
        )
        rounds.append(points)
        moved = (
            links.join(points.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(points.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .filter("ra != rb")
        )
        links = stored(moved.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = rounds.pop().join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return roots
