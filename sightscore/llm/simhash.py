"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it set, so similar texts differ in few bits. Multi-index hashing
finds all pairs within a distance: fingerprints are cut into segments; two
that differ in at most d bits differ in at most d / segments bits in one of
them. So every fingerprint looks up, for each segment, all values within that
small distance, and complete distances are checked on what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightscore.llm.common import free_name, row_key, stored
from sightscore.llm.components import connected_components

BITS = 64
SEED = 42


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint as an unsigned number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    counts = np.zeros(BITS, np.int64)
    total = len(words) - shingle + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, 1 << 16):
        part = words[start : start + (1 << 16) + shingle - 1]
        hashes = [digest(join(s), SEED) for s in zip(*(part[k:] for k in range(shingle)))]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; shingles are ``shingle`` words in a row, repeats included (all
    words, if fewer), hashed with XXH64. Null or blank texts have 0.
    """

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return compute(text)


def near_pairs(fingerprints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct longs in ``fingerprint`` that differ in at most ``max_distance`` bits.

    A pair may appear once per segment.
    """
    width = BITS // segments
    if width * segments != BITS or segments < 2:
        raise ValueError("segments must be 2, 4, 8 or so")
    flips = [sum(1 << b for b in bits) for r in range(max_distance // segments + 1) for bits in combinations(range(width), r)]
    value = F.col("fingerprint")

    def entries(masks: list[int]) -> DataFrame:
        """(key, fingerprint): each segment's value under each mask, tagged with the segment."""
        parts = [
            F.shiftrightunsigned(value, width * s).bitwiseAND(F.lit((1 << width) - 1)).bitwiseXOR(F.lit(s << width))
            for s in range(segments)
        ]
        keys = F.flatten(
            F.transform(F.array(*(F.lit(m).cast("long") for m in masks)), lambda m: F.array(*(p.bitwiseXOR(m) for p in parts)))
        )
        return fingerprints.select(F.explode(keys).alias("key"), value)

    balls = entries(flips).withColumnRenamed("fingerprint", "a")
    table = entries([0]).withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return balls.join(table, "key").filter((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; groups are the connected components. Returns one row
    per row of ``docs``: ``doc_id``, ``key`` (the row's ``row_key``),
    ``fingerprint`` (long), ``group`` (the same long for a whole group) and
    ``component_id``, the smallest id in the group (null if all are null). Texts without words form one group, with any others whose
    fingerprint is near zero.
    """
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")),
        "fingerprints",
    )
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_pairs(distinct.select("fingerprint"), max_distance))
    rooted = stored(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        ),
        "rooted",
    )
    lowest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "groups")
    groups = rooted.join(lowest, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    groups = stored(groups, "fingerprint-groups")
    return rows.join(groups, "fingerprint").select("doc_id", "key", "fingerprint", "group", "component_id")


def one_per_group(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, nulls first.

    Of several rows with that id, the one whose text has the smallest hash
    stays; of rows that are equal in both, any one.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance, doc_id, text)
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    key, n = free_name(docs, "key"), free_name(docs, "n")
    keep = stored(first.select(F.col("first.key").alias(key)), "representatives")
    rows = docs.withColumn(key, row_key(doc_id, text)).join(keep, key, "left_semi")
    return rows.withColumn(n, F.row_number().over(Window.partitionBy(key).orderBy(key))).filter(F.col(n) == 1).drop(key, n)
