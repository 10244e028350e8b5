"""Reproducible row samples: Bernoulli samples and per-tree subsamples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightscore.functions.draws import uniform_draw

# Purpose tags keep the draws of different samplers unrelated.
BERNOULLI_TAG = 1
TREE_SAMPLE_TAG = 2
TREE_BLOCK_TAG = 3
# Trees whose keys for a row are drawn together. Part of the draw: another value gives other samples.
TREES_PER_BLOCK = 64


def bernoulli_sample(
    df: DataFrame,
    fraction: float,
    seed: int,
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``id_cols`` the draw is a hash of the seed and the row's ids, so the
    sample depends only on ids, seed and fraction -- not on partitioning, and a
    retried task keeps the same rows. Without ids Spark's seeded ``rand`` is
    used, which is reproducible for the same input files and split settings.
    The probability is the same for every row whatever its group, so a rare
    group can vanish. Fraction 0 is an error; fraction 1 keeps every row.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    if id_cols:
        u = uniform_draw(seed, BERNOULLI_TAG, *[F.col(c) for c in id_cols])
    else:
        u = F.rand(seed)
    return df.filter(u < F.lit(float(fraction)))


def with_line_ids(df: DataFrame, keys: Sequence[str], values: Sequence[str], out: str) -> DataFrame:
    """Add a long id to rows without a unique key: a hash of ``keys`` and of the
    row's number among those with equal keys, in the order of ``values``.

    Rows equal in both are interchangeable, so the ids don't depend on how the
    table is stored. Few rows share their keys.
    """
    same = Window.partitionBy(*keys).orderBy(*values)
    return df.withColumn(out, F.xxhash64(*keys, F.row_number().over(same)))


# Copies of a row that one task numbers at a time.
COPIES_TOGETHER = 10_000


def with_copy_ids(df: DataFrame, out: str) -> DataFrame:
    """Add a long id to rows that have no key at all: a hash of all their values
    and of a number among the rows that are equal in every column.

    Equal rows are counted, not gathered. Where they are many, they are numbered in
    blocks, so a row that makes up a third of the table is spread over many tasks. The ids don't
    depend on how the table is stored.
    """
    values = df.columns
    counted = df.groupBy(*values).agg(F.count(F.lit(1)).alias("_n"))
    few = counted.filter(F.col("_n") <= COPIES_TOGETHER).select("*", F.lit(1).cast("long").alias("_first"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COPIES_TOGETHER).cast("long")))
    many = counted.filter(F.col("_n") > COPIES_TOGETHER).select("*", first.alias("_first")).repartition(*values, "_first")
    last = F.least(F.col("_n"), F.col("_first") + (COPIES_TOGETHER - 1))
    copies = few.unionAll(many).select(*values, F.explode(F.sequence("_first", last)).alias("_copy"))
    return copies.select(*values, F.xxhash64(*values, "_copy").alias(out))


def require_rows(df: DataFrame, what: str = "sample") -> DataFrame:
    """Raise when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"the {what} is empty")
    return df


def tree_subsamples(
    df: DataFrame,
    features: Sequence[str],
    n_trees: int,
    sample_sizes: Sequence[int],
    seed: int,
    id_col: str,
    n_rows: int,
) -> DataFrame:
    """Rows drawn per tree; see :func:`draw_tree_samples`."""
    return draw_tree_samples(df, features, n_trees, sample_sizes, seed, id_col, n_rows)[0]


def draw_tree_samples(
    df: DataFrame,
    features: Sequence[str],
    n_trees: int,
    sample_sizes: Sequence[int],
    seed: int,
    id_col: str,
    n_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Rows drawn per tree, uniformly without replacement, for several sample sizes.

    Every (row, tree) pair has a uniform key; a tree's sample of size s is the
    s rows with the smallest keys (ties by id), so smaller samples are nested
    in larger ones and draws never depend on partitioning. Only pairs whose key
    falls below a cut sized for the largest sample (plus six standard
    deviations) leave the scan, so the shuffle carries about trees x sample
    size rows whatever the table size. A cut that leaves a tree short is
    widened and the draw repeated, so every tree gets exactly
    ``min(s, n_rows)`` rows.

    For each block of trees, a row's smallest key is drawn first, then the tree
    that has it, then the keys above it. Together they are distributed like
    separate draws, but one hash shows that no tree of the block wants the row,
    which holds for most rows of a large table.

    Returns ``sample_size, tree_id, <id_col>, x`` with ``x`` the feature array;
    ``sample_size`` is the requested size each row belongs to. The second
    value is the cached candidate table, for the caller to unpersist.
    """
    sizes = sorted({int(s) for s in sample_sizes})
    effective = {s: min(s, n_rows) for s in sizes}
    need = max(effective.values())
    rate = min(1.0, (need + 6.0 * math.sqrt(need) + 20.0) / max(n_rows, 1))
    rid = F.col(id_col)
    x = F.array(*[F.col(f).cast("double") for f in features]).alias("x")
    columns = list(dict.fromkeys([id_col, *features]))
    n_blocks = math.ceil(n_trees / TREES_PER_BLOCK)
    # 1 - (1 - draw)^(1 / trees) turns one uniform draw into the smallest of so many.
    draw = uniform_draw(seed, TREE_BLOCK_TAG, F.col("_block"), rid)
    lowest = -F.expm1(F.log1p(-draw) / TREES_PER_BLOCK)
    owner = F.floor(uniform_draw(seed, TREE_BLOCK_TAG, F.col("_block"), rid, "tree") * TREES_PER_BLOCK)
    tree = F.col("_block") * TREES_PER_BLOCK + F.col("_place")
    key = F.when(F.col("_place") == F.col("_owner"), F.col("_lowest")).otherwise(
        F.col("_lowest") + (1 - F.col("_lowest")) * uniform_draw(seed, TREE_SAMPLE_TAG, tree, rid)
    )
    while True:
        blocks = df.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_block"))
        if rate < 1.0:
            # The draw at which the smallest key reaches the cut, a little more for rounding.
            blocks = blocks.filter(draw < F.lit(-math.expm1(TREES_PER_BLOCK * math.log1p(-rate)) * (1 + 1e-9)))
        pairs = blocks.select(
            rid, x, "_block", lowest.alias("_lowest"), owner.alias("_owner"),
            F.explode(F.sequence(F.lit(0), F.lit(TREES_PER_BLOCK - 1))).alias("_place"),
        )
        pairs = pairs.select(rid, "x", tree.alias("tree_id"), key.alias("_key")).filter(F.col("tree_id") < n_trees)
        if rate < 1.0:
            pairs = pairs.filter(F.col("_key") < F.lit(rate))
        cands = pairs.persist(StorageLevel.MEMORY_AND_DISK)
        if rate == 1.0:
            break
        full = cands.groupBy("tree_id").count().filter(F.col("count") >= need).count()
        if full == n_trees:
            break
        cands.unpersist()
        rate = min(1.0, rate * 2.0)
    ranked = cands.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("tree_id").orderBy("_key", id_col))
    ).filter(F.col("_rank") <= need)
    sizes_arr = F.array(*[F.lit(s) for s in sizes])
    eff_map = F.create_map(*[v for s in sizes for v in (F.lit(s), F.lit(effective[s]))])
    samples = ranked.select(
        F.explode(F.filter(sizes_arr, lambda s: F.col("_rank") <= eff_map[s])).alias("sample_size"),
        F.col("tree_id").cast("int").alias("tree_id"),
        rid,
        "x",
    )
    return samples, cands
