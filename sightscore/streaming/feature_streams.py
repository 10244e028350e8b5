"""Streaming scoring of feature rows with a saved forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightscore.config import DEFAULT_MODEL_ID, THRESHOLD
from sightscore.operators.features import assert_finite, complete_rows
from sightscore.operators.forest import Forest, with_scores
from sightscore.plans.common import FEATURE_COLUMNS, saved_forest
from sightscore.plans.model_jobs import scored_model_sql
from sightscore.streaming.export_streams import StreamPaths, finish, table_stream


def start_flag_features(
    stream: DataFrame,
    forest: Forest,
    paths: StreamPaths,
    threshold: float = THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Score complete feature rows as they arrive and append those whose score
    reaches the threshold. The forest is broadcast once when the query starts;
    scoring is a per-row map, so the stream keeps no state."""
    rows = assert_finite(complete_rows(stream).select(*FEATURE_COLUMNS), forest.features)
    flagged = (
        with_scores(rows, forest, features=forest.features)
        .filter(F.col("anomaly_score") >= F.lit(float(threshold)))
        .select("row_id", "taxon_concept_id", "anomaly_score")
    )
    writer = flagged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(paths.output)


def stream_flag_features(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Feature rows flagged by the scoring stream under a saved forest."""
    forest = saved_forest(spark, folder, model_id)
    paths = StreamPaths.fresh(spark, "stream-flag-features")
    finish(start_flag_features(table_stream(spark, folder, "sighting_features"), forest, paths))
    return spark.read.parquet(paths.output)


STREAM_FLAG_FEATURES_SQL = (
    scored_model_sql() + f"\nSELECT row_id, taxon_concept_id, anomaly_score FROM scored WHERE anomaly_score >= {THRESHOLD}"
)
