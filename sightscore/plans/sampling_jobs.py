"""Named jobs over the feature table: completeness, validation, frequency
quantiles and bins, and the reproducible 5% sample."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.config import FEATURES, FREQUENCY_BINS, QUANTILE_RELATIVE_ERROR, SAMPLE_FRACTION, SEED
from sightscore.operators.features import feature_validation, label_validation
from sightscore.operators.quantiles import (
    approx_boundaries,
    bin_counts,
    boundaries_frame,
    exact_boundaries,
    label_bins,
)
from sightscore.operators.sampling import bernoulli_sample as keep_fraction
from sightscore.operators.sampling import require_rows
from sightscore.plans.common import complete_features
from sightscore.plans.model_jobs import COMPLETE_FEATURE_ROWS_SQL, EXACT_BOUNDARIES_SQL
from sightscore.sources.tables import read_table
from sightscore.sources.versions import output_folder

FREQ = "species_frequency"

# --- SQL statements of the same results -------------------------------------

VALIDATE_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {i} AS position, count(*) AS rows, "
    f"count(*) FILTER (WHERE isinf({f})) AS infinite_values, "
    f"count(*) FILTER (WHERE isinf({f})) = 0 AS ok FROM ({COMPLETE_FEATURE_ROWS_SQL}) c"
    for i, f in enumerate(FEATURES)
)

VALIDATE_LABELS_SQL = """
SELECT reviewed, count(*) AS rows, coalesce(reviewed IN (0, 1), false) AS valid
FROM sighting_features GROUP BY reviewed
"""

EXACT_FREQUENCY_BOUNDARIES_SQL = EXACT_BOUNDARIES_SQL


# --- jobs --------------------------------------------------------------------


def complete_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows cast to the fixed schema, keeping only complete rows."""
    return complete_features(spark, folder)


def validate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Infinite values per feature among the complete rows."""
    return feature_validation(complete_features(spark, folder), FEATURES)


def validate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per review-label value and whether the value is valid."""
    rows = read_table(spark, folder, "sighting_features")
    return label_validation(rows.select(F.col("reviewed").cast("int").alias("reviewed")), "reviewed")


def frequency_quantile_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate species-frequency octile boundaries (rank error 0.001 N)."""
    bounds = approx_boundaries(complete_features(spark, folder), FREQ, FREQUENCY_BINS, QUANTILE_RELATIVE_ERROR)
    return boundaries_frame(spark, bounds)


def exact_frequency_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Exact species-frequency octile boundaries; fewer than two distinct ones is an error."""
    return boundaries_frame(spark, exact_boundaries(complete_features(spark, folder), FREQ, FREQUENCY_BINS))


def _binned(spark: SparkSession, folder: str) -> DataFrame:
    rows = complete_features(spark, folder)
    bounds = approx_boundaries(rows, FREQ, FREQUENCY_BINS, QUANTILE_RELATIVE_ERROR)
    return label_bins(rows, FREQ, bounds, "freq_bin")


def frequency_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete row's species-frequency octile label Q1..Q8."""
    return _binned(spark, folder).select("row_id", FREQ, "freq_bin")


def frequency_bin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows per octile, before sampling."""
    return bin_counts(_binned(spark, folder))


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete row kept with probability 0.05 by a hash of its row_id."""
    sample = keep_fraction(complete_features(spark, folder), SAMPLE_FRACTION, SEED, ["row_id"])
    return require_rows(sample)


def sampled_bin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per octile (bins from all complete rows) in the 5% sample."""
    sample = keep_fraction(_binned(spark, folder), SAMPLE_FRACTION, SEED, ["row_id"])
    return bin_counts(sample)


@dataclass
class StratifiedSample:
    """The sample and its two bin reports."""

    sample: DataFrame
    bins_before: DataFrame
    bins_after: DataFrame
    boundaries: list[float]


def stratified_sample(
    rows: DataFrame,
    column: str = FREQ,
    bins: int = FREQUENCY_BINS,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    id_cols: list[str] | None = None,
    relative_error: float = QUANTILE_RELATIVE_ERROR,
    out: str | None = None,
) -> StratifiedSample:
    """Label rows by quantile bin of ``column``, report bin counts, and keep a
    Bernoulli sample with one probability for every bin.

    The bins serve the two reports only: each row is kept independently,
    whatever its bin, so proportions hold in expectation. The sample keeps the
    input's columns; an empty sample is an error. With ``out`` the sample is
    written there as Parquet; an existing folder is an error, never replaced.
    """
    bounds = approx_boundaries(rows, column, bins, relative_error)
    binned = label_bins(rows, column, bounds, "freq_bin")
    sampled = keep_fraction(binned, fraction, seed, id_cols)
    require_rows(sampled)
    sample = sampled.drop("freq_bin")
    if out is not None:
        sample.write.mode("errorifexists").parquet(out)
    return StratifiedSample(sample, bin_counts(binned), bin_counts(sampled), bounds)


def stratified_sample_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """5% sample of the complete rows, written as Parquet with the bin counts
    before and after sampling beside it; returns the sample as written."""
    base = output_folder(spark, out, "stratified-sample")
    result = stratified_sample(complete_features(spark, folder), id_cols=["row_id"], out=f"{base}/sample")
    result.bins_before.write.mode("errorifexists").parquet(f"{base}/bins_before")
    result.bins_after.write.mode("errorifexists").parquet(f"{base}/bins_after")
    return spark.read.parquet(f"{base}/sample")
