"""The tree of all beginnings of conversations, with totals over its subtrees.

Conversations that start with the same turns share a path from the root. Each
node is one such beginning, known by a rolling hash of its turns.

Totals over subtrees need no walk from level to level, however deep the tree.
The tree is split at centroids: starting at the top of a component, the path
to its centroid follows the nodes through which most of its conversations run.
What hangs off that path are smaller components, split in the same way. A node
belongs to the path on which the number of conversations, rounded down to a
power of two, is its own. Since fewer than half as many run through a component
below, no node has more than log2(conversations) paths above it. So each node
adds its amounts once to every path above it, at the place where its component
hangs, and a running total from a path's centroid to its top does the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightscore.llm.common import SPACES, stored
from sightscore.llm.running import in_ranges, with_running

NODE = ["depth", "h1", "h2"]
# Ids of this many values in a row are joined in one piece.
IDS_TOGETHER = 100_000


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for every beginning of every conversation: its node, the hashes ``p1`` and ``p2`` of
    the node above, and ``words`` of its last turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_hash = [F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in ((1, "t1"), (2, "t2"))]
    words = F.size(F.array_remove(F.split(text, f"[{SPACES}]+"), "")).cast("long").alias("words")
    # Sorting into ranges reads its rows twice; from here on they are a few numbers each, without texts.
    turns = stored(turns.filter("conv_id is not null").select("conv_id", "turn", *turn_hash, words), "turn-hashes")
    rows = in_ranges(turns, "conv_id", ["turn", "t1", "t2"], "turns")
    order = ["turn", "t1", "t2"]
    rows = with_running(rows, "conv_id", order, {"depth": F.lit(1)})
    last = {p: F.xxhash64("depth", t) for p, t in (("p1", "t1"), ("p2", "t2"))}
    rows = with_running(rows, "conv_id", order, {}, {"h1": last["p1"], "h2": last["p2"]})
    rows = rows.select("conv_id", *NODE, *[F.col(h).bitwiseXOR(last[p]).alias(p) for h, p in (("h1", "p1"), ("h2", "p2"))], "words")
    every = turns.select("conv_id")
    if conversations is not None:
        every = every.unionAll(conversations.select("conv_id").filter("conv_id is not null"))
    nothing = [F.lit(0).cast("long").alias(c) for c in (*NODE, "p1", "p2", "words")]
    return stored(rows.unionByName(every.distinct().select("conv_id", *nothing)), "beginnings")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name more ids, of conversations without turns, which end at the root.
    Turns are compared by role and text (null counts as empty) in the order of
    ``turn``, null first; the order of turns with equal numbers depends on their
    contents only, and repeated turns count. Turns without ``conv_id`` are left out.

    A node is known by ``conv_id``, the smallest of its conversations, and
    ``depth``, its number of turns. The other columns: ``parent_conv_id`` (the
    node above has one turn less; null at the root), ``n_convs``, ``n_children``,
    and over the subtree ``n_leaves`` and ``repeated_words``, the words that need
    not be stored again if each node's last turn is stored once. The second
    table has ``conv_id``, ``node_conv_id`` and ``depth``. No input, no nodes.
    """
    rows = _beginnings(turns, conversations)
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("node_conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2"),
    )
    nodes = stored(nodes.withColumn("rank", F.length(F.bin("n_convs"))), "prefix-nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("h1"), F.col("p2").alias("h2")]
    children = nodes.filter("depth > 0").select(*above).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(
        nodes.withColumns(
            {"leaves": (F.col("n_children") == 0).cast("long"), "repeated": (F.col("n_convs") - 1) * F.col("words")}
        ),
        "prefix-amounts",
    )

    # The paths that a conversation runs through, from where it enters to where it leaves each.
    speakers = nodes.select(F.col("node_conv_id").alias("conv_id")).distinct()
    ranked = rows.join(speakers, "conv_id", "left_semi").join(nodes.select(*NODE, "rank"), NODE)
    legs = ranked.groupBy("conv_id", "rank").agg(F.min(F.struct(*NODE)).alias("path"), F.max("depth").alias("leaves_at"))
    legs = stored(legs.withColumnRenamed("conv_id", "node_conv_id"), "centroid-paths")

    amounts = nodes.groupBy("node_conv_id", "rank").agg(F.sum("leaves").alias("leaves"), F.sum("repeated").alias("repeated"))
    below = Window.partitionBy("node_conv_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    hanging = legs.join(amounts, ["node_conv_id", "rank"], "left").select(
        "path", F.col("leaves_at").alias("depth"), F.sum("leaves").over(below).alias("leaves"), F.sum("repeated").over(below).alias("repeated")
    )
    own = nodes.join(legs.select("node_conv_id", "rank", "path"), ["node_conv_id", "rank"])
    about = ["node_conv_id", "n_convs", "n_children", "p1", "p2"]
    places = own.select("path", "depth", "leaves", "repeated", *about).unionByName(hanging.filter("leaves is not null"), True)
    places = places.groupBy("path", "depth").agg(
        F.sum("leaves").alias("leaves"), F.sum("repeated").alias("repeated"), *[F.max(c).alias(c) for c in about]
    )
    upwards = places.withColumn("up", -F.col("depth"))
    totals = with_running(
        in_ranges(upwards, "path", ["up"], "paths"), "path", ["up"], {"n_leaves": F.col("leaves"), "repeated_words": F.col("repeated")}
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("node_conv_id").alias("parent_conv_id"))
    tree = totals.join(parents, ["depth", "p1", "p2"], "left").select(
        F.col("node_conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "repeated_words"
    )
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    return tree, ends.join(nodes.select(*NODE, "node_conv_id"), NODE).select("conv_id", "node_conv_id", "depth")


def ending_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per ``node_conv_id`` and ``depth``: SHA-256 of the ids of the conversations
    that end there, ascending and separated by commas.

    Ids are joined in pieces of bounded length, and each node's pieces are read
    one after another, so a node at which many conversations end needs no more memory.
    """
    key = ["node_conv_id", "depth"]
    pieces = ends.groupBy(*key, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*key, "ids"))):
                if node == now:
                    sha.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, sha.hexdigest()))
                now, sha = node, hashlib.sha256(ids.encode())
            yield _digests(done)
        if now:
            yield _digests([(*now, sha.hexdigest())])

    ordered = pieces.repartition(*key).sortWithinPartitions(*key, "piece")
    return ordered.mapInArrow(digest, "node_conv_id long, depth long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string())
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["node_conv_id", "depth", "ends_sha256"])
