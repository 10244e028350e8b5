"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightscore.sources.workspace import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def smallest_connected(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``, of one type that can be ordered) the
    smallest one that it is connected with, as ``node`` and ``smallest``.

    Smallest nodes, and nodes linked only to themselves, have no row. Links are
    turned into stars around small nodes until nothing changes: a node hands its
    larger neighbours, then its smaller ones, to the smallest it knows (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). No node's links are gathered in one place.
    """
    down = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    links = materialize(links.filter("a != b").select(*down).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            return links.withColumnRenamed("other", "smallest")
        before = now
        both = materialize(links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other"))))
        larger = both.filter("other > node").join(_lowest(both), "node")
        links = materialize(larger.select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct())
        low = _lowest(links)
        smaller = links.join(low, "node").filter("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = materialize(smaller.unionAll(low.select("node", F.col("low").alias("other"))).distinct())
