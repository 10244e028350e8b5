"""A manifest of a table's rows as a tree of SHA-256 digests.

Each row has a leaf digest. Two neighbours in a row become the digest of both,
level by level, until one root is left; a node without a neighbour becomes the
digest of itself. Groups of rows (such as languages) have trees of their own,
whose roots are the leaves of a last tree. A row's proof holds, for each level,
the digest beside it: with the leaf it gives the root, so one row can be
verified without the others.

Digests are lowercase hexadecimal text. Aligned blocks of 1,024 nodes keep each
of their levels as one string, in which every digest has its fixed place:
parents are the digests of substrings, and the substrings beside a node are its
part of the proof. The roots of the blocks are handled in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightscore.llm.common import stored
from sightscore.llm.running import in_ranges, with_running

HEX = 64
BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS

PROOF = "array<struct<left:string,right:string>>"


def sha256(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[str]) -> Column:
    """Digest of a row: each column as its length in UTF-8 bytes, ``:`` and its text, or ``-`` for null."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return sha256(*[field(c) for c in columns])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` has with ``proof``; the manifest's root if both are unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: sha256(level["left"], digest, level["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in ``proof``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _digest_at(level: Column, place: Column) -> Column:
    """The digest at ``place`` of a level, '' after its end."""
    # Bytes, since a substring of text has to walk over all characters before it.
    return F.substring(level.cast("binary"), place * HEX + 1, F.lit(HEX)).cast("string")


def _parents(level: Column) -> Column:
    pair = lambda i: F.sha2(F.substring(level.cast("binary"), i * (2 * HEX) + 1, F.lit(2 * HEX)), 256)
    last = F.floor((F.length(level) - 1) / (2 * HEX)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), pair), "")


def _beside(levels: Column, place: Column) -> Column:
    """For each level but the last, the digests to the left and right of the node above ``place``."""

    def one(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2), height)).cast("int")
        odd = at % 2 == 1
        return F.struct(
            F.when(odd, _digest_at(level, at - 1)).otherwise("").alias("left"),
            F.when(odd, "").otherwise(_digest_at(level, at + 1)).alias("right"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), one)


def _with_proofs(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (``tree``, ``place`` from 0, ``digest``, ``kept``) with their tree's root and their proof.

    ``above`` gets the root of every tree as such a table and says how it goes on
    from there: ``tree``, ``place``, ``subroot``, ``root`` and ``proof``.
    """
    one = F.struct("place", "digest", "kept")
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(one)).alias("all"))
    # A block that isn't full is the last one of its tree. If it is also the first, its levels end at one node.
    alone = (F.col("block") == 0) & (F.size("all") < BLOCK)
    heights = F.array(*[F.lit(h) for h in range(BLOCK_LEVELS)])
    heights = F.filter(heights, lambda h: ~alone | (F.pow(F.lit(2), h) < F.size("all")))
    bottom = F.array(F.array_join("all.digest", ""))
    levels = F.aggregate(heights, bottom, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    blocks = stored(blocks.select("tree", "block", F.col("all.kept").alias("kept"), levels.alias("levels")), "digest-levels")
    tops = blocks.select("tree", F.col("block").alias("place"), F.element_at("levels", -1).alias("digest"), F.lit(0).alias("kept"))
    upper = above(tops) if tops.filter("place > 0").isEmpty() else _with_proofs(tops, above)
    upper = upper.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("proof").alias("upper"))

    def row(kept: Column, i: Column) -> Column:
        return F.struct(
            (F.col("block") * BLOCK + i).alias("place"),
            _digest_at(F.element_at("levels", 1), i).alias("digest"),
            kept.alias("kept"),
            F.concat(_beside(F.col("levels"), i), F.col("upper")).alias("proof"),
        )

    return blocks.join(upper, ["tree", "block"]).select("tree", "subroot", "root", F.inline(F.transform("kept", row)))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    placed = in_ranges(rows, "tree", order, "leaves")
    return with_running(placed, "tree", order, {"place": F.lit(1)}).withColumn("place", F.col("place") - 1)


def _join_trees(tops: DataFrame) -> DataFrame:
    """One tree over the roots of all trees, in the order of their names."""
    rows = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    rows = _numbered(rows, ["name"]).select("tree", "place", "digest", F.col("name").alias("kept"))
    end = lambda top: top.select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    return _with_proofs(rows, end).select(
        F.col("kept").alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "proof"
    )


def manifest(docs: DataFrame, columns: Sequence[str], group: str = "lang", order: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """The place of every row of ``docs`` in a digest tree over ``columns``.

    Rows of one ``group`` are in ascending ``order`` (null first, ties by
    digest), groups in the order of their names' bytes (null first). Returns
    ``order`` and the columns named in ``carry``, then ``leaf``, ``subroot``
    (of the group), ``root`` and ``proof``: for each level from the leaf up, the
    digests ``left`` and ``right`` of it, '' where there are none. Repeated
    rows have leaves of their own. An empty table has no root and gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    kept = F.struct(order, *carry)
    leaves = docs.select(name.alias("tree"), F.col(order).alias("by"), row_digest(columns).alias("digest"), kept.alias("kept"))
    # Sorting reads its rows twice; stored leaves keep it from reading and hashing the whole texts again.
    nodes = _numbered(stored(leaves, "leaf-digests"), ["by", "digest"]).select("tree", "place", "digest", "kept")
    return _with_proofs(nodes, _join_trees).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
