"""Isolation forests on Spark: growing, storing and applying them.

Model.  A forest is a node table (one row per node; root 1, children of n are
2n and 2n+1) plus its parameters. It has at most trees x (2 psi - 1) rows
whatever the data size, which is what lets a fitted forest be collected and
broadcast -- with that bound checked before it is.

Growing.  The trees' subsamples, of all forests of a grid together, are
shuffled once by tree, and each tree is grown in a task of its own. Draws
depend only on seed, sample size, tree and node, so the same seed gives the
same forest on any partitioning, and a forest of fewer trees is a prefix of a
larger one.

Scoring.  Rows are routed through every tree inside an Arrow-batched pandas
UDF (see :mod:`sightscore.operators.tree_kernels`); nothing is shuffled and no
rows x trees table is built.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sightscore.config import FEATURES, SEED, THRESHOLD
from sightscore.functions.pathlength import average_path_length, average_path_length_expr, score_from_mean_path
from sightscore.operators import tree_kernels
from sightscore.operators.sampling import draw_tree_samples
from sightscore.sources.workspace import materialize

# Ship the routing kernels with the UDFs, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(tree_kernels)

# Bounds on what is collected to the driver and broadcast to executors.
MAX_MODEL_NODES = 20_000_000
MAX_BROADCAST_NODES = 2_000_000

# Rows in one pack, and packs that one task scores at most.
PACK_ROWS = 10_000
TASK_PACKS = 128

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("split_feature", T.IntegerType()),
        T.StructField("split_value", T.DoubleType()),
        T.StructField("path_length", T.DoubleType()),
    ]
)


def height_limit(sample_size: int) -> int:
    """ceil(log2 psi): the depth at which growth stops."""
    return int(math.ceil(math.log2(max(sample_size, 2))))


def with_leaf_path_lengths(nodes: DataFrame) -> DataFrame:
    """Add ``path_length = depth + c(size)`` on leaves (null split) and null on
    internal nodes; computed once per leaf instead of once per row."""
    return nodes.withColumn(
        "path_length",
        F.when(
            F.col("split_feature").isNull(),
            F.col("depth").cast("double") + average_path_length_expr(F.col("size")),
        ),
    )


@dataclass
class Forest:
    """A fitted or saved isolation forest held as its (bounded) node table."""

    nodes: pd.DataFrame
    n_trees: int
    sample_size: int  # psi actually used, min(requested, rows)
    height_limit: int
    features: tuple[str, ...] = FEATURES
    seed: int | None = None
    _chunks: list = field(default_factory=list, repr=False)

    def node_frame(self, spark: SparkSession) -> DataFrame:
        """The node table as a DataFrame (small by construction)."""
        arrays = []
        for f in NODE_SCHEMA.fields:
            col = self.nodes[f.name]
            typ = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64()}.get(f.dataType, pa.float64())
            arrays.append(pa.array(col.to_numpy(), type=typ, from_pandas=True) if typ == pa.float64()
                          else pa.array(col.astype("Int64"), type=typ, from_pandas=True))
        table = pa.Table.from_arrays(arrays, names=NODE_SCHEMA.fieldNames())
        return spark.createDataFrame(table, NODE_SCHEMA)

    def prefix(self, n_trees: int) -> "Forest":
        """The forest made of the first ``n_trees`` trees (tree ids in order)."""
        keep = sorted(self.nodes["tree_id"].unique())[:n_trees]
        return Forest(
            self.nodes[self.nodes["tree_id"].isin(keep)].reset_index(drop=True),
            len(keep),
            self.sample_size,
            self.height_limit,
            self.features,
            self.seed,
        )


def collect_nodes(nodes: DataFrame, what: str = "forest", bound: int | None = None) -> pd.DataFrame:
    """Collect a node table through Arrow, refusing one above the model-size
    bound. ``bound`` is a proven upper limit on its rows, when known; otherwise
    the rows are counted first."""
    size = bound if bound is not None else nodes.count()
    if size > MAX_MODEL_NODES:
        raise ValueError(f"{what} has more than {MAX_MODEL_NODES} nodes; too large to apply")
    return nodes.toArrow().to_pandas()


def load_saved_forest(models: DataFrame, nodes: DataFrame, model_id: int) -> Forest:
    """Read one saved forest from the model and node tables."""
    meta = models.filter(F.col("model_id") == F.lit(model_id)).limit(2).collect()
    if len(meta) != 1:
        raise ValueError(f"model {model_id} not found")
    m = meta[0]
    table = with_leaf_path_lengths(nodes.filter(F.col("model_id") == F.lit(model_id)).drop("model_id"))
    # Trees of psi rows have at most 2 psi - 1 nodes each.
    bound = int(m["n_trees"]) * (2 * int(m["effective_sample_size"]) - 1)
    pdf = collect_nodes(table, f"model {model_id}", bound)
    return Forest(
        nodes=pdf,
        n_trees=int(m["n_trees"]),
        sample_size=int(m["effective_sample_size"]),
        height_limit=int(m["height_limit"]),
        features=tuple(m["feature_names"]),
        seed=int(m["random_state"]),
    )


def save_forest(spark: SparkSession, forest: Forest, folder: str, model_id: int = 1) -> None:
    """Write a forest to a new ``folder``, as a table of its parameters and one of its
    nodes; :func:`load_saved_forest` reads both."""
    models = spark.createDataFrame(
        [(model_id, forest.n_trees, forest.sample_size, forest.height_limit, forest.seed, list(forest.features))],
        "model_id long, n_trees int, effective_sample_size int, height_limit int, random_state long, feature_names array<string>",
    )
    nodes = forest.node_frame(spark).drop("path_length").withColumn("model_id", F.lit(model_id).cast("long"))
    models.withColumn("trained_at", F.current_timestamp()).coalesce(1).write.parquet(f"{folder}/forest_models.parquet")
    nodes.write.parquet(f"{folder}/forest_nodes.parquet")


# --- applying a forest ---------------------------------------------------------


def release(forest: Forest) -> None:
    """Free the memory that a forest's copies take on the executors; scores made with it must be written."""
    for _, _, handle in forest._chunks:
        handle.destroy()
    forest._chunks.clear()


def _tree_chunks(forest: Forest) -> list[tuple[int, int, pd.DataFrame]]:
    """Trees grouped into consecutive chunks of at most MAX_BROADCAST_NODES nodes:
    (first tree position, end position, nodes)."""
    nodes = forest.nodes
    order = sorted(nodes["tree_id"].unique())
    counts = nodes.groupby("tree_id").size().reindex(order).to_numpy()
    chunks, start, total = [], 0, 0
    for pos, n in enumerate(counts):
        if total and total + n > MAX_BROADCAST_NODES:
            chunks.append((start, pos))
            start, total = pos, 0
        total += int(n)
    chunks.append((start, len(order)))
    out = []
    for a, b in chunks:
        ids = order[a:b]
        out.append((a, b, nodes[nodes["tree_id"].isin(ids)]))
    return out


def _compiled_chunks(spark: SparkSession, forest: Forest):
    """Broadcast compiled chunks of the forest, built once per forest object."""
    if forest._chunks:
        return forest._chunks
    max_path = float(forest.nodes["path_length"].max(skipna=True) or 0.0)
    bits = tree_kernels.fixed_point_bits(forest.n_trees, max_path)
    sc = spark.sparkContext
    for a, b, nodes in _tree_chunks(forest):
        compiled = tree_kernels.compile_forest(nodes, bits)
        forest._chunks.append((a, b, sc.broadcast(compiled)))
    return forest._chunks


def _path_sum_udf(handle, cuts: list[int]):
    if len(cuts) == 1:
        cut = cuts[0]

        @pandas_udf("long")
        def path_sum(x: pd.DataFrame) -> pd.Series:
            cf = handle.value
            sums = tree_kernels.prefix_path_sums(cf, x.to_numpy(dtype=np.float64), [cut])
            return pd.Series(sums[:, 0])

        return path_sum

    @pandas_udf("array<long>")
    def path_sums(x: pd.DataFrame) -> pd.Series:
        cf = handle.value
        sums = tree_kernels.prefix_path_sums(cf, x.to_numpy(dtype=np.float64), cuts)
        return pd.Series(list(sums))

    return path_sums


def mean_path_columns(
    spark: SparkSession,
    forest: Forest,
    prefixes: Sequence[int] | None = None,
    features: Sequence[str] | None = None,
) -> list[Column]:
    """Mean path length of each row over the first ``p`` trees, per ``p`` in
    ``prefixes`` (default: all trees), as columns over the feature columns."""
    feats = list(features or forest.features)
    cuts = list(prefixes or [forest.n_trees])
    x = F.struct(*[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(feats)])
    totals: list[Column | None] = [None] * len(cuts)
    scale = None
    for a, b, handle in _compiled_chunks(spark, forest):
        scale = handle.value["scale"]
        local = [max(0, min(c, b) - a) for c in cuts]
        udf = _path_sum_udf(handle, local)
        out = udf(x)
        parts = [out] if len(local) == 1 else [out[j] for j in range(len(local))]
        totals = [p if t is None else t + p for t, p in zip(totals, parts)]
    return [t.cast("double") / F.lit(scale) / F.lit(float(c)) for t, c in zip(totals, cuts)]


def with_scores(
    df: DataFrame,
    forest: Forest,
    out: str = "anomaly_score",
    features: Sequence[str] | None = None,
    mean_path: str | None = None,
) -> DataFrame:
    """Add the anomaly score ``2^(-mean path / c(psi))`` of every row."""
    spark = df.sparkSession
    mean = mean_path_columns(spark, forest, features=features)[0]
    if mean_path:
        df = df.withColumn(mean_path, mean)
        return df.withColumn(out, score_from_mean_path(F.col(mean_path), forest.sample_size))
    return df.withColumn(out, score_from_mean_path(mean, forest.sample_size))


def with_prefix_scores(
    df: DataFrame,
    forest: Forest,
    prefixes: Sequence[int],
    out: str = "anomaly_score",
    features: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (input row, prefix) with columns ``n_trees`` and ``out``:
    scores under the first ``p`` trees of ``forest``, from one routing pass."""
    means = mean_path_columns(df.sparkSession, forest, prefixes, features)
    pairs = F.array(*[F.struct(F.lit(int(p)).alias("n_trees"), m.alias("_mean")) for p, m in zip(prefixes, means)])
    exploded = df.withColumn("_p", F.explode(pairs))
    return exploded.select(
        *df.columns,
        F.col("_p.n_trees").alias("n_trees"),
        score_from_mean_path(F.col("_p._mean"), forest.sample_size).alias(out),
    )


def packed_rows(df: DataFrame, features: Sequence[str], label: str, n_rows: int) -> DataFrame:
    """The features and labels of ``df`` in packs of up to PACK_ROWS rows, written once.

    For tables that many forests score: handing rows one by one to Python costs more than
    routing them, and a pack is handed over as a whole. ``features`` holds doubles, one
    feature after another, and ``labels`` one byte per row. Labels other than 0 and 1 fail.
    """
    bad = F.raise_error(F.lit(f"label {label} must be 0 or 1")).cast("int")
    y = F.when(F.col(label).isin(0, 1), F.col(label)).otherwise(bad).cast("byte")
    columns = df.select(*[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)], y.alias("label"))
    pack_rows = PACK_ROWS

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, pack_rows):
                *x, labels = (c.to_numpy(zero_copy_only=False) for c in batch.slice(start, pack_rows).columns)
                yield pa.RecordBatch.from_pydict({"features": [np.concatenate(x).tobytes()], "labels": [labels.tobytes()]})

    packs = -(-n_rows // PACK_ROWS)
    tasks = max(1, -(-packs // TASK_PACKS), min(packs, 4 * df.sparkSession.sparkContext.defaultParallelism))
    return materialize(columns.mapInArrow(pack, "features binary, labels binary").repartition(tasks))


def packed_scores(packs: DataFrame, forest: Forest) -> DataFrame:
    """The anomaly scores (doubles) and labels of each pack of :func:`packed_rows`, as :func:`with_scores` gives them."""
    chunks = [(b - a, handle) for a, b, handle in _compiled_chunks(packs.sparkSession, forest)]
    width, n_trees, normal = len(forest.features), float(forest.n_trees), average_path_length(forest.sample_size)

    def score(batches):
        for batch in batches:
            for features, labels in zip(batch.column("features"), batch.column("labels")):
                X = np.frombuffer(features.as_buffer()).reshape(width, -1).T
                total = sum(tree_kernels.prefix_path_sums(h.value, X, [trees])[:, 0] for trees, h in chunks)
                mean = total / chunks[0][1].value["scale"] / n_trees
                scores = np.power(2.0, -(mean / normal))
                yield pa.RecordBatch.from_pydict({"scores": [scores.tobytes()], "labels": [labels.as_py()]})

    return packs.mapInArrow(score, "scores binary, labels binary")


def flag(score: str | Column = "anomaly_score", threshold: float = THRESHOLD) -> Column:
    """1 when the score reaches the threshold (equal counts), else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return (s >= F.lit(float(threshold))).cast("int")


def tree_path_lengths(
    df: DataFrame,
    forest: Forest,
    id_col: str,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (row, tree): ``id_col, tree_id, leaf_node_id, path_length``."""
    spark = df.sparkSession
    feats = list(features or forest.features)
    handles = _compiled_chunks(spark, forest)
    schema = T.StructType(
        [
            T.StructField(id_col, df.schema[id_col].dataType),
            T.StructField("tree_id", T.IntegerType()),
            T.StructField("leaf_node_id", T.LongType()),
            T.StructField("path_length", T.DoubleType()),
        ]
    )
    handle_list = [h for _, _, h in handles]

    def route(batches):
        for pdf in batches:
            X = pdf[feats].to_numpy(dtype=np.float64)
            ids = pdf[id_col].to_numpy()
            for h in handle_list:
                cf = h.value
                leaf, path = tree_kernels.tree_paths(cf, X)
                n_t = cf["roots"].shape[0]
                yield pd.DataFrame(
                    {
                        id_col: np.repeat(ids, n_t),
                        "tree_id": np.tile(cf["tree_ids"], len(ids)).astype(np.int32),
                        "leaf_node_id": leaf.ravel(),
                        "path_length": path.ravel(),
                    }
                )

    return df.select(id_col, *feats).mapInPandas(route, schema)


# --- growing a forest ------------------------------------------------------------


@dataclass(frozen=True)
class ForestSpec:
    sample_size: int  # psi actually used; keys the forest
    height_limit: int


GROWN_SCHEMA = T.StructType(
    [
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("split_feature", T.IntegerType()),
        T.StructField("split_value", T.DoubleType()),
    ]
)


def grow_forests(
    samples: DataFrame, specs: Sequence[ForestSpec], n_features: int, seed: int, n_trees: int
) -> pd.DataFrame:
    """Grow every tree of every forest in ``samples`` and collect the node table.

    ``samples`` has ``sample_size, tree_id, x`` (x the feature array). The
    samples are shuffled once by (forest, tree) -- about trees x psi rows,
    whatever the table size -- and each tree grows in its own task, level by
    level (see :func:`tree_kernels.grow_tree`). A group is one tree's sample,
    so no group is larger than psi rows.
    """
    heights = {s.sample_size: s.height_limit for s in specs}
    cols = [f"f{i}" for i in range(n_features)]
    flat = samples.select("sample_size", "tree_id", *[F.col("x")[i].alias(c) for i, c in enumerate(cols)])

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        forest = int(pdf["sample_size"].iloc[0])
        tree = int(pdf["tree_id"].iloc[0])
        nodes = tree_kernels.grow_tree(pdf[cols].to_numpy(dtype=np.float64), heights[forest], seed, forest, tree)
        n = nodes["node_id"].size
        return pd.DataFrame(
            {
                "sample_size": np.full(n, forest, dtype=np.int32),
                "tree_id": np.full(n, tree, dtype=np.int32),
                "node_id": nodes["node_id"],
                "depth": nodes["depth"],
                "size": nodes["size"],
                "split_feature": pd.Series(nodes["split_feature"], dtype="Int32").mask(
                    nodes["split_feature"] < 0
                ),
                "split_value": nodes["split_value"],
            }
        )

    # An explicit split by tree keeps adaptive execution from merging this
    # small but CPU-heavy shuffle into a single task.
    parts = max(1, min(n_trees * len(specs), samples.sparkSession.sparkContext.defaultParallelism * 4))
    flat = flat.repartition(parts, "sample_size", "tree_id")
    grown = flat.groupBy("sample_size", "tree_id").applyInPandas(grow, GROWN_SCHEMA)
    # A tree of psi rows has at most 2 psi - 1 nodes.
    bound = sum(n_trees * (2 * s.sample_size - 1) for s in specs)
    return collect_nodes(with_leaf_path_lengths(grown), "grown forest", bound)


def fit_forests(
    df: DataFrame,
    n_trees: int,
    sample_sizes: Sequence[int],
    seed: int = SEED,
    id_col: str = "row_id",
    features: Sequence[str] = FEATURES,
    n_rows: int | None = None,
) -> dict[int, Forest]:
    """Fit one forest of ``n_trees`` trees per requested sample size.

    ``df`` holds finite features and a unique ``id_col``. psi is clamped to the
    row count and the height limit is ceil(log2 psi). Returns forests keyed by
    requested sample size, where sizes clamped to the same psi have the same
    forest; the label never enters.
    """
    if n_trees <= 0:
        raise ValueError("n_trees must be positive")
    if any(s <= 1 for s in sample_sizes):
        raise ValueError("sample_size must be greater than 1")
    n = n_rows if n_rows is not None else df.count()
    if n < 2:
        raise ValueError("need at least 2 rows to fit an isolation forest")
    # Requested sizes above the row count share one forest.
    effective = {int(s): min(int(s), n) for s in sample_sizes}
    specs = [ForestSpec(s, height_limit(s)) for s in sorted(set(effective.values()))]
    samples, cands = draw_tree_samples(df, features, n_trees, [s.sample_size for s in specs], seed, id_col, n)
    try:
        nodes = grow_forests(samples, specs, len(features), seed, n_trees)
    finally:
        cands.unpersist()
    forests = {
        s.sample_size: Forest(
            nodes=nodes[nodes["sample_size"] == s.sample_size].drop(columns=["sample_size"]).reset_index(drop=True),
            n_trees=n_trees,
            sample_size=s.sample_size,
            height_limit=s.height_limit,
            features=tuple(features),
            seed=seed,
        )
        for s in specs
    }
    return {requested: forests[used] for requested, used in sorted(effective.items())}


def fit_forest(
    df: DataFrame,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = SEED,
    id_col: str = "row_id",
    features: Sequence[str] = FEATURES,
    n_rows: int | None = None,
) -> Forest:
    """Fit one isolation forest; see :func:`fit_forests`."""
    return fit_forests(df, n_trees, [sample_size], seed, id_col, features, n_rows)[int(sample_size)]
