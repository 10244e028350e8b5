"""Exact top-k search by inner product with the MaxScore method.

Each dimension is a query term, and its values are the postings. Within a
shard of vectors, a term's largest possible contribution bounds its score. The
terms with small bounds are left for later: the essential terms are summed for
all vectors, and the others only for vectors that could still reach the
current k-th score. The shards' lists are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightscore.llm.common import stored

# Vectors in a shard, and queries that visit it together, on average.
SHARD_ROWS = 4096
QUERY_ROWS = 1024
# Sums of products are exact in double precision below this.
EXACT = 2.0**53


def shard_top_k(query: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """Positions and scores of the ``k`` best ``vectors``, ties to smaller ids; ``own`` marks those left out.

    ``low`` and ``high`` are each dimension's smallest and largest values.
    """
    bound = np.maximum(query * low, query * high)
    terms = np.argsort(-bound, kind="stable")
    query, left = query[terms], np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
    alive = np.flatnonzero(~own)
    if len(alive) <= k:
        return alive, vectors[alive][:, terms] @ query
    # Full scores of a few vectors give a first threshold; half of the terms are essential at first.
    sample = alive[:: max(1, len(alive) // (16 * k))]
    threshold = np.partition(vectors[sample][:, terms] @ query, -k)[-k]
    scores, done = np.zeros(len(alive), vectors.dtype), 0
    while done < len(terms):
        more = terms[done : done + max(8, (len(terms) - done + 1) // 2)]
        rows = vectors[:, more] if len(alive) == len(vectors) else vectors[np.ix_(alive, more)]
        scores = scores + rows @ query[done : done + len(more)]
        done += len(more)
        competitive = scores + left[done] >= threshold
        alive, scores = alive[competitive], scores[competitive]
    best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """The lists as rows of a matrix of whole numbers, short ones filled with zeros."""
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(int)] = np.asarray(
        lists.flatten(), dtype=np.float64
    )
    return out


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Components are turned into floor(scale * x) first. Both tables have
    ``vec_id`` and ``embedding``; vectors that are null, or hold null or
    non-finite components, take no part, and missing components count as zero.
    Vectors with the query's own id aren't candidates, and exact repeats of a
    row count once. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Sums from 2^53 on are exact too, but slow.
    """

    def clean(df: DataFrame) -> DataFrame:
        x = F.col(embedding).cast("array<double>")
        finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        rows = df.filter(F.col(vec_id).isNotNull() & finite)
        return rows.select(F.col(vec_id).cast("long").alias("vec_id"), x.alias("x")).distinct()

    def packed(df: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        """One row for each block of about ``rows`` vectors."""
        df = stored(df, name)
        blocks = math.ceil(df.count() / rows)
        block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).alias(name)
        return df.groupBy(block).agg(F.collect_list(F.struct("vec_id", "x")).alias(f"{name}_rows")), blocks

    shards, _ = packed(clean(vectors), SHARD_ROWS, "shard")
    blocks, n_blocks = packed(clean(queries), QUERY_ROWS, "block")
    # Every shard meets every block of queries, one pair to a row.
    visits = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_blocks - 1))).cast("array<bigint>")))
    pairs = visits.join(blocks, "block").select("shard_rows", "block_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                sides = [batch.column(c).slice(i, 1).flatten() for c in ("shard_rows", "block_rows")]
                lists = [s.field("x") for s in sides]
                width = max((len(x) for side in lists for x in side), default=0)
                found, asked = (np.floor(scale * _matrix(pa.concat_arrays([x]), width)) for x in lists)
                if width * np.abs(found).max(initial=0) * np.abs(asked).max(initial=0) >= EXACT:
                    found, asked = (np.vectorize(int, otypes=[object])(m) for m in (found, asked))
                ids, queries_ids = (np.asarray(s.field("vec_id")) for s in sides)
                low, high = found.min(axis=0), found.max(axis=0)
                rows = []
                for one, q in zip(queries_ids, asked):
                    at, scores = shard_top_k(q, ids == one, found, ids, low, high, k)
                    rows.append((np.full(len(at), one), ids[at], scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*rows)], names=["query_id", "vec_id", "score"]
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    scored = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
