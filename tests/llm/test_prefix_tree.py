"""The tree of beginnings against a plain walk, over wide, deep and repeated conversations."""

import random
from collections import defaultdict

from sightscore.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def plain(convs):
    nodes = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            nodes[tuple(convs[c][:d])].append(c)
    children, leaves, words = defaultdict(list), {}, {}
    for n in sorted(nodes, key=len, reverse=True):
        below = children[n]
        leaves[n] = sum(leaves[b] for b in below) or 1
        words[n] = sum(words[b] for b in below) + (len(nodes[n]) - 1) * (len(n[-1].split()) if n else 0)
        if n:
            children[n[:-1]].append(n)
    return {
        (m[0], len(n), nodes[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], words[n]) for n, m in nodes.items()
    }


def test_totals_equal_a_plain_walk(spark):
    # Made up: short chats over few phrases, copies, a very long one, and one that leaves it half-way.
    rng = random.Random(2)
    phrases = ["yes", "no thanks", "tell me more please"]
    convs = {c: rng.choices(phrases, k=rng.randint(0, 6)) for c in range(300)}
    convs |= {c: ["no thanks"] * 5 for c in range(300, 400)}
    convs |= {400: ["yes"] * 3000, 401: ["yes"] * 1500 + ["no thanks"] * 2}
    rows = [(c, n, "user", t) for c, turns in convs.items() for n, t in enumerate(turns)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    tree, ends = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(4), every)
    found = [tuple(r) for r in tree.collect()]
    assert set(found) == plain(convs) and len(found) == len(set(found))
    assert {r.conv_id: r.depth for r in ends.collect()} == {c: len(t) for c, t in convs.items()}


def test_odd_and_no_rows(spark):
    # Made up: nulls count as empty, equal numbers and repeated rows are turns of their own.
    rows = [(1, None, None, "a"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, None, "a"), (None, 1, "user", "b"), (3, 5, "", None)]
    tree, ends = prefix_tree(spark.createDataFrame(rows, TURNS))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in tree.collect()) == [(1, 0, 3), (1, 1, 2), (1, 2, 2), (3, 1, 1)]
    assert ends.count() == 3
    tree, ends = prefix_tree(spark.createDataFrame([], TURNS))
    assert tree.isEmpty() and ends.isEmpty()
