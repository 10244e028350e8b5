"""Fitting isolation forests and the jobs built on them: detection,
experiments, the hyperparameter grid and end-to-end runs from the export."""

from __future__ import annotations

import time

import pandas as pd
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightscore.config import (
    EDITED_AT,
    FEATURES,
    HISTOGRAM_BINS,
    LABEL,
    N_TREES,
    RECORD_ID,
    SAMPLE_FRACTION,
    SAMPLE_GRID,
    SAMPLE_SIZE,
    SEED,
    THRESHOLD,
    TOP_K,
    TREE_GRID,
)
from sightscore.functions.pathlength import average_path_length_expr
from sightscore.operators.evaluation import histogram, score_report
from sightscore.operators.score_blocks import block_report, packed_score_blocks, score_blocks
from sightscore.operators.features import assert_binary_label, assert_finite
from sightscore.operators.forest import (
    Forest,
    fit_forest,
    fit_forests,
    flag,
    packed_rows,
    packed_scores,
    release,
    with_prefix_scores,
    with_scores,
    NODE_SCHEMA,
)
from sightscore.operators.ordering import dense_rank_desc, ranks_within, top_rows
from sightscore.operators.sampling import bernoulli_sample, draw_tree_samples, require_rows, with_line_ids
from sightscore.plans.common import complete_features, spread
from sightscore.plans.model_jobs import COMPLETE_FEATURE_ROWS_SQL, c_sql
from sightscore.plans.prepare import prepare_observations
from sightscore.sources.delimited import read_typed_csv, write_csv, write_ordered
from sightscore.sources.tables import FEATURE_SCHEMA, read_table
from sightscore.sources.versions import output_folder, read_current
from sightscore.sources.workspace import materialize, shared_folder, store

SCORED_COLUMNS = ("anomaly_score", "is_anomaly", "anomaly_rank")


# --- SQL statements of the same results -------------------------------------

FOREST_PARAMETERS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({COMPLETE_FEATURE_ROWS_SQL}) c),
g AS (SELECT t.n_trees::INTEGER AS n_trees, s.sample_size::INTEGER AS sample_size
      FROM unnest({list(TREE_GRID)}) t(n_trees), unnest({list(SAMPLE_GRID)}) s(sample_size)),
e AS (SELECT g.*, least(g.sample_size, n.n)::INTEGER AS eff FROM g, n)
SELECT n_trees, sample_size, eff AS effective_sample_size,
       CAST(ceil(log2(eff)) AS INTEGER) AS height_limit, {c_sql('eff')} AS c_psi
FROM e
"""


# --- fitting -----------------------------------------------------------------


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete feature rows checked to be finite, spread over the cluster."""
    return spread(assert_finite(complete_features(spark, folder), FEATURES))


def tree_subsamples(spark: SparkSession, folder: str) -> DataFrame:
    """Rows drawn for each of 100 trees (psi = min(256, N), seed 42)."""
    rows = model_rows(spark, folder)
    n = rows.count()
    samples, candidates = draw_tree_samples(rows, FEATURES, N_TREES, [SAMPLE_SIZE], SEED, "row_id", n)
    samples = materialize(samples)
    candidates.unpersist()
    return samples.select(
        "tree_id", "row_id", *[F.col("x")[i].alias(f) for i, f in enumerate(FEATURES)]
    )


def grow_isolation_trees(spark: SparkSession, folder: str) -> DataFrame:
    """The node table of 100 trees grown from their samples."""
    forest = fit_forest(model_rows(spark, folder), N_TREES, SAMPLE_SIZE, SEED)
    return forest.node_frame(spark)


def fit_isolation_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A fitted forest's nodes with its parameters repeated on every row."""
    forest = fit_forest(model_rows(spark, folder), N_TREES, SAMPLE_SIZE, SEED)
    return forest.node_frame(spark).select(
        *NODE_SCHEMA.fieldNames(),
        F.lit(forest.n_trees).cast("int").alias("n_trees"),
        F.lit(forest.sample_size).cast("int").alias("effective_sample_size"),
        F.lit(forest.height_limit).cast("int").alias("height_limit"),
    )


def forest_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Effective sample size, height limit and c(psi) of every grid point."""
    rows = complete_features(spark, folder)
    n = rows.select(F.count(F.lit(1))).scalar()
    grid = spark.createDataFrame(
        [(t, s) for t in TREE_GRID for s in SAMPLE_GRID],
        T.StructType([T.StructField("n_trees", T.IntegerType()), T.StructField("sample_size", T.IntegerType())]),
    )
    eff = F.least(F.col("sample_size").cast("long"), n).cast("int")
    # ceil(log2 k) is the bit length of k - 1, exact in integers.
    height = F.when(eff >= 2, F.length(F.bin((eff - 1).cast("long")))).otherwise(F.lit(1))
    return grid.select(
        "n_trees",
        "sample_size",
        eff.alias("effective_sample_size"),
        height.cast("int").alias("height_limit"),
        average_path_length_expr(eff).alias("c_psi"),
    )


# --- detection -----------------------------------------------------------------


@dataclass
class Detection:
    """Outputs of a detection run."""

    scored: DataFrame  # every row with score, flag and, if asked for, rank
    top: DataFrame  # the top-k rows
    histogram: DataFrame  # equal-width score histogram
    locations: DataFrame  # longitude and latitude of the top-k rows
    forest: Forest


def detect_anomalies(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    id_col: str = "row_id",
    tie_break: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
    top_k: int = TOP_K,
    bins: int = HISTOGRAM_BINS,
    out: str | None = None,
    ranked: bool = True,
) -> Detection:
    """Fit a forest on ``rows`` and score, flag and rank every row.

    Features must be finite (checked inline). The scores are written once to
    the shared checkpoint folder and reused by the rank, the top-k, and the
    histogram. With ``out`` the ranked table is written in rank order to
    ``out/scores`` (Parquet) and the top rows to ``out/top`` (CSV). Without
    ``ranked`` the scored rows have no rank, which saves two shuffles; the top
    rows always have theirs.
    """
    checked = spread(assert_finite(rows, features))
    forest = fit_forest(checked, n_trees, sample_size, seed, id_col, features)
    scored = materialize(with_scores(checked, forest, features=features))
    order_cols = list(tie_break or [id_col])
    rows_out = dense_rank_desc(scored, "anomaly_score") if ranked or out is not None else scored
    rows_out = rows_out.withColumn("is_anomaly", flag("anomaly_score", threshold))
    top = top_rows(scored, top_k, [F.col("anomaly_score").desc(), *[F.col(c).asc() for c in order_cols]])
    top = ranks_within(top, "anomaly_score").withColumn("is_anomaly", flag("anomaly_score", threshold))
    hist = histogram(scored.select("anomaly_score"), "anomaly_score", bins)
    locations = top.select(*([id_col] if id_col in top.columns else []), "longitude", "latitude", "anomaly_score")
    if out is not None:
        write_ordered(rows_out, f"{out}/scores", ["anomaly_rank", *order_cols])
        write_ordered(top, f"{out}/top", ["anomaly_rank", *order_cols], fmt="csv", single_file=True)
    return Detection(rows_out, top, hist, locations, forest)


FEATURE_ROW_COLUMNS = ("row_id", "taxon_concept_id", *FEATURES, "reviewed")


def detect_anomalies_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every complete row scored, flagged and ranked by a forest fitted on
    them; the ranked table and the top rows are written (see
    :func:`detect_anomalies`) and the ranked table is returned as written."""
    base = out or shared_folder(spark, "detect-anomalies")
    detect_anomalies(complete_features(spark, folder), out=base)
    return spark.read.parquet(f"{base}/scores").select(*FEATURE_ROW_COLUMNS, *SCORED_COLUMNS)


# --- experiments ---------------------------------------------------------------

EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("train_time_sec", T.DoubleType()),
        T.StructField("eval_time_sec", T.DoubleType()),
        T.StructField("total_time_sec", T.DoubleType()),
        T.StructField("score_mean", T.DoubleType()),
        T.StructField("score_std", T.DoubleType()),
        T.StructField("score_min", T.DoubleType()),
        T.StructField("score_median", T.DoubleType()),
        T.StructField("score_max", T.DoubleType()),
    ]
)


def experiment_input(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Checked (finite features, 0/1 labels), spread and written once, so the
    timed phases exclude loading."""
    return materialize(spread(assert_binary_label(assert_finite(rows, features), label)))


def _timed_fit_and_score(rows, n_trees, sample_size, seed, id_col, features, label, n):
    """Fit, then score the same rows, timing each phase; the scores are
    written once so the timed scoring pass is the only one."""
    t0 = time.perf_counter()
    forest = fit_forest(rows, n_trees, sample_size, seed, id_col, features, n_rows=n)
    t1 = time.perf_counter()
    scored = with_scores(rows.select(id_col, label, *features), forest, features=features)
    scored = materialize(scored.select(label, "anomaly_score"))
    t2 = time.perf_counter()
    return forest, scored, t1 - t0, t2 - t1


def run_experiment(
    rows: DataFrame,
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    id_col: str = "row_id",
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    n_rows: int | None = None,
) -> Row:
    """Fit on ``rows`` (already checked, see :func:`experiment_input`), score
    the same rows, and report AUC, train / eval / total seconds and score
    statistics. ``sample_size`` in the result is the clamped psi."""
    n = n_rows if n_rows is not None else rows.count()
    forest, scored, train, evaluate = _timed_fit_and_score(rows, n_trees, sample_size, seed, id_col, features, label, n)
    report = score_report(scored, "anomaly_score", label).first()
    return Row(
        n_trees=n_trees,
        sample_size=forest.sample_size,
        auc=report["auc"],
        train_time_sec=train,
        eval_time_sec=evaluate,
        total_time_sec=train + evaluate,
        score_mean=report["score_mean"],
        score_std=report["score_std"],
        score_min=report["score_min"],
        score_median=report["score_median"],
        score_max=report["score_max"],
    )


def single_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """One experiment at the defaults: 100 trees, psi 256, seed 42."""
    rows = experiment_input(complete_features(spark, folder))
    return spark.createDataFrame([run_experiment(rows)], EXPERIMENT_SCHEMA)


def grid_scores(
    rows: DataFrame,
    tree_grid: Sequence[int] = TREE_GRID,
    sample_grid: Sequence[int] = SAMPLE_GRID,
    seed: int = SEED,
    id_col: str = "row_id",
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (LABEL,),
    n_rows: int | None = None,
) -> DataFrame:
    """Scores of every row at every grid point, from one forest per sample
    size: the forest of the largest tree count is grown once and each smaller
    count scores with its first trees, which is the forest that count would
    grow with the same seed. Returns ``id_col, *keep, n_trees, sample_size
    (requested), effective_sample_size, anomaly_score``."""
    n = n_rows if n_rows is not None else rows.count()
    forests = fit_forests(rows, max(tree_grid), sample_grid, seed, id_col, features, n_rows=n)
    parts = []
    base = rows.select(id_col, *keep, *features)
    for s in sorted(forests):
        forest = forests[s]
        scored = with_prefix_scores(base, forest, sorted(tree_grid), features=features)
        parts.append(
            scored.select(
                id_col,
                *keep,
                F.col("n_trees").cast("int"),
                F.lit(s).cast("int").alias("sample_size"),
                F.lit(forest.sample_size).cast("int").alias("effective_sample_size"),
                "anomaly_score",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def experiment_grid(
    rows: DataFrame,
    tree_grid: Sequence[int] = TREE_GRID,
    sample_grid: Sequence[int] = SAMPLE_GRID,
    seed: int = SEED,
    id_col: str = "row_id",
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    out: str | None = None,
) -> DataFrame:
    """AUC and score statistics for every (trees, sample size) point, from one
    shared fit per sample size (see :func:`grid_scores`). Per-point timings
    need separate runs (:func:`timed_grid`), so they are null here. Points
    whose psi is clamped to the row count repeat the clamped value."""
    n = rows.count()
    scores = grid_scores(rows, tree_grid, sample_grid, seed, id_col, features, (label,), n_rows=n)
    keys = ["n_trees", "sample_size"]
    report = block_report(score_blocks(scores, "anomaly_score", label, keys), keys)
    clamped = F.least(F.col("sample_size"), F.lit(n)).cast("int").alias("effective_sample_size")
    nulls = {c: F.lit(None).cast("double") for c in ("train_time_sec", "eval_time_sec", "total_time_sec")}
    res = (
        report.select("*", clamped)
        .withColumns(nulls)
        .select(
            "n_trees",
            F.col("effective_sample_size").alias("sample_size"),
            "auc",
            *nulls.keys(),
            "score_mean",
            "score_std",
            "score_min",
            "score_median",
            "score_max",
        )
    )
    if out is not None:
        write_csv(res.orderBy("n_trees", "sample_size"), out, single_file=True)
    return res


def experiment_grid_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 48-point grid over the complete feature rows, written as one CSV
    ordered by trees then sample size."""
    summary = experiment_grid(experiment_input(complete_features(spark, folder)))
    # 48 rows: taken once, so writing and returning do not refit the grid.
    result = spark.createDataFrame(summary.orderBy("n_trees", "sample_size").collect(), EXPERIMENT_SCHEMA)
    write_csv(result, out or shared_folder(spark, "experiment-grid"), single_file=True)
    return result


def timed_grid(
    rows: DataFrame,
    tree_grid: Sequence[int] = TREE_GRID,
    sample_grid: Sequence[int] = SAMPLE_GRID,
    seed: int = SEED,
    id_col: str = "row_id",
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Run every grid point as its own fit and scoring pass (trees outermost),
    timing each, then report AUC and score statistics of all points in one
    grouped pass (AUC is outside the timings). The rows are stored twice
    before: as columns for drawing samples, and in packs for scoring."""
    spark = rows.sparkSession
    n = rows.count()
    drawn = store(rows.select(id_col, *features))
    packs = packed_rows(rows, features, label, n)
    timings, parts = [], []
    for t in tree_grid:
        for s in sample_grid:
            t0 = time.perf_counter()
            forest = fit_forest(drawn, t, s, seed, id_col, features, n_rows=n)
            t1 = time.perf_counter()
            scored = materialize(packed_scores(packs, forest))
            t2 = time.perf_counter()
            release(forest)
            timings.append((t, s, forest.sample_size, t1 - t0, t2 - t1, t2 - t0))
            parts.append(scored.select(F.lit(t).alias("_t"), F.lit(s).alias("_s"), "scores", "labels"))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    report = block_report(packed_score_blocks(scores, ["_t", "_s"]), ["_t", "_s"])
    times = spark.createDataFrame(
        timings, "_t int, _s int, sample_size int, train_time_sec double, eval_time_sec double, total_time_sec double"
    )
    return (
        times.join(report, ["_t", "_s"])
        .withColumnRenamed("_t", "n_trees")
        .select(*EXPERIMENT_SCHEMA.fieldNames())
    )


def grid_timing_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Separate timed runs of all 48 grid points."""
    rows = experiment_input(complete_features(spark, folder))
    return timed_grid(rows)


def prefix_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every complete row under the first 25/50/100/200 trees of one
    200-tree forest per sample size."""
    rows = materialize(model_rows(spark, folder))
    return grid_scores(rows, keep=()).select(
        "row_id", "n_trees", "sample_size", "effective_sample_size", "anomaly_score"
    )


THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("cores", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("rows_per_sec", T.DoubleType()),
        T.StructField("rows_per_core_sec", T.DoubleType()),
    ]
)


def scoring_throughput(rows: DataFrame, forest: Forest) -> Row:
    """Rows per second of scoring ``rows`` with ``forest`` at the session's
    parallelism, and rows per second of one core (rows over the summed
    running time of the scoring tasks)."""
    spark = rows.sparkSession
    n = rows.count()
    scored = with_scores(rows, forest)
    t0 = time.perf_counter()
    scored.select(F.sum("anomaly_score")).collect()
    secs = time.perf_counter() - t0
    busy = _task_seconds(scored)
    return Row(
        cores=spark.sparkContext.defaultParallelism,
        rows=n,
        n_trees=forest.n_trees,
        sample_size=forest.sample_size,
        seconds=secs,
        rows_per_sec=n / secs if secs > 0 else None,
        rows_per_core_sec=n / busy if busy > 0 else None,
    )


def _task_seconds(scored: DataFrame) -> float:
    """Summed wall time of the tasks that score ``scored``, each task timing
    its own partition (no data leaves the executors but one number per task)."""

    def timed(batches):
        start = time.perf_counter()
        for _ in batches:
            pass
        yield pd.DataFrame({"secs": [time.perf_counter() - start]})

    per_task = scored.select("anomaly_score").mapInPandas(timed, "secs double")
    return float(per_task.select(F.sum("secs")).first()[0] or 0.0)


def scoring_throughput_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rate of the default forest (100 trees, psi 256) over the
    complete rows, for the session's core count and per core."""
    rows = experiment_input(complete_features(spark, folder))
    forest = fit_forest(rows, N_TREES, SAMPLE_SIZE, SEED)
    return spark.createDataFrame([scoring_throughput(rows, forest)], THROUGHPUT_SCHEMA)


# --- end-to-end runs from the raw export ---------------------------------------

EXPORT_OUTPUT = ("global_unique_identifier", "taxon_concept_id", *FEATURES, "reviewed", *SCORED_COLUMNS)


def score_export(
    raw: DataFrame, out: str | None = None, carry: tuple[str, ...] = (), ranked: bool = True
) -> Detection:
    """Prepare the raw export into feature rows and detect anomalies among all
    kept lines. The export has no unique key, so each line is known by its
    record, its last edit and a number among equal lines; results don't depend
    on how the export is stored. The prepared rows are written once and
    reused. ``carry`` names extra raw columns passed through to the result."""
    prepared = prepare_observations(raw, carry=(RECORD_ID, EDITED_AT, *carry))
    numbered = materialize(with_line_ids(prepared, [RECORD_ID, EDITED_AT], FEATURES, "_line_id"))
    return detect_anomalies(numbered, id_col="_line_id", tie_break=[RECORD_ID, "_line_id"], out=out, ranked=ranked)


def score_whole_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every kept export line scored, flagged and ranked; the table is written
    in rank order and returned as written."""
    base = out or shared_folder(spark, "score-whole-export")
    score_export(read_table(spark, folder, "sighting_export"), out=base)
    return spark.read.parquet(f"{base}/scores").select(*EXPORT_OUTPUT)


def export_top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most anomalous kept export lines, straight from the raw export."""
    det = score_export(read_table(spark, folder, "sighting_export"), ranked=False)
    return det.top.select(*EXPORT_OUTPUT)


def score_sampled_observations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """5% Bernoulli sample of the complete rows, then fit, score, flag and rank
    the sample (species frequency is not recomputed)."""
    sample = bernoulli_sample(complete_features(spark, folder), SAMPLE_FRACTION, SEED, ["row_id"])
    sample = materialize(require_rows(sample))
    base = out or shared_folder(spark, "score-sampled")
    sample.write.mode("errorifexists").parquet(f"{base}/sample")
    detect_anomalies(sample, out=base)
    return spark.read.parquet(f"{base}/scores").select(*FEATURE_ROW_COLUMNS, *SCORED_COLUMNS)


PREPARED_TEXT_SCHEMA = T.StructType(
    [T.StructField(RECORD_ID, T.StringType()), T.StructField(EDITED_AT, T.StringType()), *FEATURE_SCHEMA.fields]
)


def prepare_then_sample(spark: SparkSession, folder: str, out: str | None = None):
    """Prepare the export, store the feature rows as CSV, read them back with
    the fixed schema (dropping incomplete rows, so an empty id is dropped
    here), and keep a 5% Bernoulli sample. The sample and the bin counts before
    and after sampling are written side by side."""
    from sightscore.plans.sampling_jobs import stratified_sample
    from sightscore.operators.features import complete_rows

    base = output_folder(spark, out, "prepare-then-sample")
    prepared = prepare_observations(read_table(spark, folder, "sighting_export"), carry=(RECORD_ID, EDITED_AT))
    write_csv(prepared, f"{base}/features")
    back = read_typed_csv(spark, f"{base}/features", PREPARED_TEXT_SCHEMA)
    rows = materialize(with_line_ids(complete_rows(back), [RECORD_ID, EDITED_AT], FEATURES, "_line_id"))
    result = stratified_sample(rows, id_cols=["_line_id"], out=f"{base}/sample")
    result.bins_before.write.mode("errorifexists").parquet(f"{base}/bins_before")
    result.bins_after.write.mode("errorifexists").parquet(f"{base}/bins_after")
    return result


def prepare_then_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sample of :func:`prepare_then_sample`, read back from where it was written."""
    base = shared_folder(spark, "prepare-then-sample")
    prepare_then_sample(spark, folder, out=base)
    return read_current(spark, base, "sample").drop("_line_id", EDITED_AT)
