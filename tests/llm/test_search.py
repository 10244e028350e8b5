"""Top-k search against every inner product."""

import math
import random

import pytest

from sightscore.llm import maxscore

NAN, INF = float("nan"), float("inf")


def plain_top_k(vectors, queries, k, scale=1024):
    whole = lambda x: [math.floor(scale * c) for c in x]
    good = lambda x: x is not None and all(c is not None and math.isfinite(c) for c in x)
    rows = {(i, tuple(whole(x))) for i, x in vectors if i is not None and good(x)}
    out = []
    for q, x in queries:
        if q is not None and good(x):
            found = sorted((-sum(a * b for a, b in zip(whole(x), y)), i) for i, y in rows if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard", [40, 4096])
def test_results_equal_every_product(spark, monkeypatch, shard):
    monkeypatch.setattr(maxscore, "SHARD_ROWS", shard)
    monkeypatch.setattr(maxscore, "QUERY_ROWS", 7)
    rng = random.Random(8)
    vectors = [(i, [rng.gauss(0, 1) * (j % 5 + 1) for j in range(24)]) for i in range(500)]
    # Copies tie; the rest take no part, or are short or empty.
    vectors += [(i + 500, vectors[i % 3][1]) for i in range(40)]
    vectors += [(600, None), (601, [1.0, None]), (602, [NAN, 1.0]), (603, [INF]), (604, [0.5]), (605, []), (None, [1.0])]
    queries = [v for v in vectors if v[0] is None or v[0] % 20 == 0 or v[0] > 600]
    schema = "vec_id long, embedding array<float>, label int, x int"
    table = lambda rows: spark.createDataFrame([(*r, None, 1) for r in rows], schema)
    vectors_df, queries_df = table(vectors), table(queries)
    exact = lambda df: [(r.vec_id, r.embedding) for r in df.collect()]
    got = sorted(map(tuple, maxscore.top_k(vectors_df, queries_df, 10).collect()))
    assert got == plain_top_k(exact(vectors_df), exact(queries_df), 10)


def test_few_large_and_no_vectors(spark):
    rows = [(1, [1e6, 1.0]), (2, [1e6, 1.001]), (3, [1e6, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, maxscore.top_k(df, df).collect())) == plain_top_k(rows, rows, 10)
    assert maxscore.top_k(df.limit(0), df.limit(0)).count() == 0
    assert maxscore.top_k(df, df.limit(0)).count() == 0
