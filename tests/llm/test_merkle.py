"""Digest trees against plain ones, over trees of one and of several blocks."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sightscore.llm.merkle import BLOCK, folded_root, manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, "b": 3}, {None: BLOCK, "": BLOCK + 1, "é": 2 * BLOCK + 3, "b": 7}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i, name, i % 5 or None) for name, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, place int").repartition(3)
    found = manifest(docs, ["doc_id", "lang", "place"], carry=["lang"])
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {n: [h(*map(field, r)) for r in rows if r[1] == n] for n in sizes}
    subroots = {n: root(leaves[n]) for n in sizes}
    top = root([subroots[n] for n in sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))])
    got = found.select("*", folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.leaf == leaves[r.lang][r.doc_id] and r.subroot == subroots[r.lang]
        assert r.root == top == r.folded
    assert found.filter(folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).isEmpty()


def test_odd_and_no_rows(odd_docs, no_docs):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    assert manifest(odd_docs, columns).count() == odd_docs.count()
    assert manifest(no_docs, columns).isEmpty()
