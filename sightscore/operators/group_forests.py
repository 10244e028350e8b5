"""One isolation forest per group of rows, each row scored by its own group's forest.

Groups may be many and of any size. Each group's forest is fitted in one task,
from all of its rows or, in a large group, from a random pool that the trees
draw their samples from. To be scored, a group's rows are cut into chunks and
meet a copy of their forest there: no forest is broadcast, and no group has to
fit in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightscore.config import SEED
from sightscore.functions.draws import uniform_draw
from sightscore.functions.pathlength import average_path_length_expr
from sightscore.operators import tree_kernels
from sightscore.operators.forest import height_limit
from sightscore.sources.workspace import materialize

# About as many rows as a group's trees draw from, and rows scored together.
POOL_ROWS = 1 << 16
CHUNK_ROWS = 1 << 16
POOL_TAG = 4


def score_within_groups(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    id_col: str = "row_id",
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = SEED,
) -> DataFrame:
    """``id_col``, ``key``, ``group_rows`` and ``anomaly_score`` of every row whose ``key`` isn't null.

    Features must be finite and ``id_col`` unique. A group's scores depend on its
    own rows and the seed only. A row that is alone in its group has no score.
    """
    spark = df.sparkSession
    sizes = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("group_rows")))
    rows = df.select(id_col, key, *[F.col(f).cast("double").alias(f) for f in features]).join(sizes, key)
    several = rows.filter("group_rows > 1")
    # c(0) to c(psi), for the leaves.
    leaf_path = spark.range(sample_size + 1).select("id", average_path_length_expr("id").alias("c")).toPandas()
    leaf_path = leaf_path.sort_values("id")["c"].to_numpy()
    columns = list(features)

    def fit(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(id_col)
        ids, x = pool[id_col].to_numpy(), pool[columns].to_numpy(dtype=np.float64)
        psi = min(sample_size, len(x))
        if psi < len(x):
            draws = (tree_kernels.hashed_uniform([seed, t, ids]) for t in range(n_trees))
            x = np.concatenate([x[np.argpartition(d, psi)[:psi]] for d in draws])
        else:
            x = np.tile(x, (n_trees, 1))
        tree = np.repeat(np.arange(n_trees), psi)
        nodes = pd.DataFrame(tree_kernels.grow_tree(x, height_limit(psi), seed, psi, tree))
        leaf = nodes["split_feature"] < 0
        nodes["path_length"] = (nodes["depth"] + leaf_path[nodes["size"]]).where(leaf)
        nodes["split_feature"] = nodes["split_feature"].where(~leaf)
        bits = tree_kernels.fixed_point_bits(n_trees, float(nodes["path_length"].max()))
        compiled = tree_kernels.compile_forest(nodes, bits)
        needed = ("feature", "threshold", "left", "path_fixed", "node_id", "roots", "depth", "scale")
        return pd.DataFrame({key: [pool[key].iloc[0]], "forest": [pickle.dumps({k: compiled[k] for k in needed})]})

    pool = several.filter(uniform_draw(seed, POOL_TAG, F.col(id_col)) < F.lit(float(POOL_ROWS)) / F.col("group_rows"))
    kind = df.schema[key].dataType.simpleString()
    # Small but CPU-heavy groups: a number of partitions keeps adaptive execution from merging them into one task.
    tasks = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pool = pool.drop("group_rows").repartition(tasks, key)
    forests = materialize(pool.groupBy(key).applyInPandas(fit, f"{key} {kind}, forest binary"))

    def score(chunk: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        compiled = pickle.loads(forest["forest"].iloc[0])
        sums = tree_kernels.prefix_path_sums(compiled, chunk[columns].to_numpy(dtype=np.float64), [n_trees])
        return chunk[[id_col, key, "group_rows"]].assign(mean_path=sums[:, 0] / compiled["scale"] / n_trees)

    chunks = F.ceil(F.col("group_rows") / CHUNK_ROWS)
    placed = several.withColumn("chunk", F.pmod(F.xxhash64(id_col), chunks))
    copies = forests.join(sizes, key).select(key, "forest", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"))
    id_kind = df.schema[id_col].dataType.simpleString()
    placed, copies = placed.repartition(tasks, key, "chunk"), copies.repartition(tasks, key, "chunk")
    scored = placed.groupBy(key, "chunk").cogroup(copies.groupBy(key, "chunk")).applyInPandas(
        score, f"{id_col} {id_kind}, {key} {kind}, group_rows long, mean_path double"
    )
    usual = average_path_length_expr(F.least(F.col("group_rows"), F.lit(sample_size)))
    found = scored.select(id_col, key, "group_rows", F.pow(F.lit(2.0), -F.col("mean_path") / usual).alias("anomaly_score"))
    alone = rows.filter("group_rows = 1").select(id_col, key, "group_rows", F.lit(None).cast("double").alias("anomaly_score"))
    return found.unionAll(alone)
