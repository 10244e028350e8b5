"""Cleaning, sampling and scoring an export whose lines have no ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightscore.config import SPECIES_KEY
from sightscore.operators.sampling import with_copy_ids
from sightscore.plans.forest_jobs import SCORED_COLUMNS, detect_anomalies
from sightscore.plans.prepare import PREPARED_COLUMNS, prepare_observations
from sightscore.plans.sampling_jobs import stratified_sample
from sightscore.sources.tables import EXPORT_NEEDED_COLUMNS, read_table
from sightscore.sources.workspace import shared_folder


def clean_sample_and_score(raw: DataFrame, out: str) -> DataFrame:
    """Clean ``raw``, keep 5% of its lines, and score and rank these by a forest fitted on them.

    Lines are known by their values and a number among equal ones, so the same
    lines give the same sample and scores in any order and any files. Writes to
    the new folder ``out``: ``features``, all feature rows; ``bins_before`` and
    ``bins_after``, rows per octile of species frequency before and after
    sampling; ``sample``; ``scores``, ordered by rank; and ``top``, the 100 most
    anomalous rows as CSV. Returns the scores as written.
    """
    spark = raw.sparkSession
    present = [c for c in raw.columns if c.strip() in EXPORT_NEEDED_COLUMNS]
    prepare_observations(raw.select(*present), carry=()).write.parquet(f"{out}/features")
    rows = spark.read.parquet(f"{out}/features").filter(f"{SPECIES_KEY} != ''")
    with_copy_ids(rows, "line_id").write.parquet(f"{out}/numbered")
    result = stratified_sample(spark.read.parquet(f"{out}/numbered"), id_cols=["line_id"], out=f"{out}/sample")
    result.bins_before.write.parquet(f"{out}/bins_before")
    result.bins_after.write.parquet(f"{out}/bins_after")
    detect_anomalies(spark.read.parquet(f"{out}/sample"), id_col="line_id", out=out)
    return spark.read.parquet(f"{out}/scores").select(*PREPARED_COLUMNS, *SCORED_COLUMNS)


def clean_sample_score(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw export cleaned, sampled at 5%, scored and ranked, from its twelve needed columns only."""
    return clean_sample_and_score(read_table(spark, folder, "sighting_export"), out or shared_folder(spark, "clean-sample-score"))
