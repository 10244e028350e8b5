"""Shared inputs of the named jobs: complete feature rows and saved forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightscore.config import DEFAULT_MODEL_ID, FEATURES
from sightscore.operators.features import assert_finite, complete_rows
from sightscore.operators.forest import Forest, load_saved_forest, with_scores
from sightscore.sources.tables import read_table

FEATURE_TABLE = "sighting_features"
FEATURE_COLUMNS = ("row_id", "taxon_concept_id", *FEATURES, "reviewed")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has
    cores (a small file is one split) before CPU-heavy per-row work; a large
    table already arrives in many splits and is left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def complete_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with none of species id, the six features and the label
    null or NaN, cast to the fixed schema by name."""
    return complete_rows(read_table(spark, folder, FEATURE_TABLE)).select(*FEATURE_COLUMNS)


def saved_forest(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> Forest:
    return load_saved_forest(
        read_table(spark, folder, "forest_models"), read_table(spark, folder, "forest_nodes"), model_id
    )


def scored_features(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Complete rows with ``anomaly_score`` under a saved forest; an infinite
    feature fails the job."""
    forest = saved_forest(spark, folder, model_id)
    rows = spread(assert_finite(complete_features(spark, folder), forest.features))
    return with_scores(rows, forest, features=forest.features)
