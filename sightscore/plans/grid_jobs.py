"""Named jobs over the log of hyperparameter-grid runs.

A run logged twice appears as two equal rows with the same ``run_id``; it
counts once. Means ignore nulls (failed runs have no AUC or total time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.sources.tables import read_table

# --- SQL statements of the same results -------------------------------------

_RUNS_SQL = "SELECT DISTINCT * FROM grid_runs"
AUC_BY_SAMPLE_SIZE_SQL = f"SELECT sample_size, avg(auc) AS mean_auc FROM ({_RUNS_SQL}) GROUP BY sample_size"
TIME_BY_SAMPLE_SIZE_SQL = (
    f"SELECT sample_size, avg(total_time_sec) AS mean_total_time_sec FROM ({_RUNS_SQL}) GROUP BY sample_size"
)
AUC_BY_N_TREES_SQL = f"SELECT n_trees, avg(auc) AS mean_auc FROM ({_RUNS_SQL}) GROUP BY n_trees"
TIME_BY_N_TREES_SQL = (
    f"SELECT n_trees, avg(total_time_sec) AS mean_total_time_sec FROM ({_RUNS_SQL}) GROUP BY n_trees"
)
GRID_POINT_SUMMARY_SQL = f"""
SELECT n_trees, sample_size, count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE auc IS NULL) AS failed_runs,
       avg(auc) AS mean_auc, avg(total_time_sec) AS mean_total_time_sec
FROM ({_RUNS_SQL}) GROUP BY n_trees, sample_size
"""
BEST_GRID_POINTS_SQL = f"""
WITH p AS (SELECT n_trees, sample_size, avg(auc) AS mean_auc FROM ({_RUNS_SQL})
           WHERE auc IS NOT NULL GROUP BY n_trees, sample_size)
SELECT DISTINCT ON (n_trees) n_trees, sample_size, mean_auc FROM p
ORDER BY n_trees, mean_auc DESC, sample_size
"""


# --- operators ---------------------------------------------------------------


def distinct_runs(runs: DataFrame, key: str = "run_id") -> DataFrame:
    """One row per run: rows repeated under the same ``key`` are copies."""
    return runs.dropDuplicates([key])


def mean_by(runs: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` per ``group``, ascending by group. In a log with run
    ids each run counts once; a fresh grid summary has none, and each row counts."""
    if "run_id" in runs.columns:
        runs = distinct_runs(runs)
    return runs.groupBy(group).agg(F.avg(value).alias(out)).orderBy(group)


def union_logs(logs: Sequence[DataFrame]) -> DataFrame:
    """Append run logs by column name, keeping repeated rows (a bag union)."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


# --- jobs --------------------------------------------------------------------


def grid_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_runs")


def auc_by_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AUC per sample size, for the AUC-versus-psi figure."""
    return mean_by(grid_runs(spark, folder), "sample_size", "auc", "mean_auc")


def time_by_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total run time per sample size."""
    return mean_by(grid_runs(spark, folder), "sample_size", "total_time_sec", "mean_total_time_sec")


def auc_by_n_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AUC per number of trees."""
    return mean_by(grid_runs(spark, folder), "n_trees", "auc", "mean_auc")


def time_by_n_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total run time per number of trees."""
    return mean_by(grid_runs(spark, folder), "n_trees", "total_time_sec", "mean_total_time_sec")


def grid_point_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid point: runs, failed runs, mean AUC and mean total time."""
    runs = distinct_runs(grid_runs(spark, folder))
    return runs.groupBy("n_trees", "sample_size").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("auc").isNull()).alias("failed_runs"),
        F.avg("auc").alias("mean_auc"),
        F.avg("total_time_sec").alias("mean_total_time_sec"),
    )


def best_grid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per number of trees, the sample size with the highest mean AUC (ties to
    the smaller size)."""
    runs = distinct_runs(grid_runs(spark, folder)).filter(F.col("auc").isNotNull())
    points = runs.groupBy("n_trees", "sample_size").agg(F.avg("auc").alias("mean_auc"))
    best = points.groupBy("n_trees").agg(
        F.min_by(F.struct("sample_size", "mean_auc"), F.struct((-F.col("mean_auc")).alias("a"), F.col("sample_size").alias("b"))).alias("_best")
    )
    return best.select("n_trees", F.col("_best.sample_size").alias("sample_size"), F.col("_best.mean_auc").alias("mean_auc"))
