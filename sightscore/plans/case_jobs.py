"""Flagged sightings gathered into cases for reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.config import FEATURES, LABEL, RECORD_ID, SPECIES_KEY, THRESHOLD
from sightscore.operators.cases import with_cases
from sightscore.operators.features import assert_finite
from sightscore.operators.forest import Forest, with_scores
from sightscore.operators.frequency import frequency_encode, relative_frequency
from sightscore.operators.quality import latest_versions
from sightscore.plans.common import saved_forest, spread
from sightscore.plans.history_jobs import kept_lines
from sightscore.sources.tables import read_table
from sightscore.sources.workspace import materialize, shared_folder

# A bird that stays is reported by many observers within days and a few kilometres.
CASE_KM, CASE_DAYS = 10.0, 7


def flagged_records(raw: DataFrame, forest: Forest, threshold: float = THRESHOLD) -> DataFrame:
    """The latest version of each export record that passes the cleaning and reaches the threshold."""
    lines = materialize(kept_lines(latest_versions(raw), carry=(RECORD_ID, "observer_id")))
    rows = frequency_encode(lines, relative_frequency(lines, SPECIES_KEY), SPECIES_KEY)
    scored = with_scores(spread(assert_finite(rows, FEATURES)), forest, features=forest.features)
    return scored.filter(F.col("anomaly_score") >= threshold).select(
        RECORD_ID, SPECIES_KEY, "observer_id", "observation_date", "latitude", "longitude", LABEL, "anomaly_score"
    )


def case_summary(members: DataFrame) -> DataFrame:
    """One row per case: its records, observers, reviewed records, dates and highest score."""
    return members.groupBy("case_id").agg(
        F.min(SPECIES_KEY).alias(SPECIES_KEY),
        F.count("*").alias("records"),
        F.count_distinct("observer_id").alias("observers"),
        F.count_if(F.col(LABEL) == 1).alias("reviewed_records"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.max("anomaly_score").alias("max_score"),
    )


def review_cases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flagged sightings of one species that are close in place and time as one case, so that a
    reported bird is judged once. Writes the case of every flagged record to the new folder ``out``."""
    target = out or shared_folder(spark, "review-cases")
    flagged = materialize(flagged_records(read_table(spark, folder, "sighting_export"), saved_forest(spark, folder)))
    with_cases(flagged, SPECIES_KEY, RECORD_ID, "observation_date", CASE_KM, CASE_DAYS).write.parquet(target)
    return case_summary(spark.read.parquet(target))
