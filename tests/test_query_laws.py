"""Properties of the named queries whose results are random draws or fitted
models, checked on the sf0.01 tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sightscore.config import FEATURES
from sightscore.sources.versions import read_current
from sightscore.plans import export_jobs as J
from sightscore.plans import forest_jobs as FJ
from sightscore.plans import sampling_jobs as S
from sightscore.plans.common import complete_features


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def complete_count(spark, folder):
    return complete_features(spark, folder).count()


def within_sample_bound(k, n, p=0.05):
    return abs(k - p * n) <= 5 * math.sqrt(p * (1 - p) * n) + 2


def test_tree_subsamples_cover_rows_as_expected(spark, folder, complete_count):
    n = complete_count
    s = FJ.tree_subsamples(spark, folder)
    per_tree = s.groupBy("tree_id").agg(F.count("*").alias("k"), F.countDistinct("row_id").alias("d")).collect()
    assert len(per_tree) == 100
    assert all(r["k"] == r["d"] == min(256, n) for r in per_tree)
    drawn = s.select("row_id").distinct().count()
    q = (1 - min(256, n) / n) ** 100
    assert abs((n - drawn) - n * q) <= 5 * math.sqrt(n * q * (1 - q))


def test_fitted_forest_structure(spark, folder):
    nodes = FJ.fit_isolation_forest(spark, folder).toPandas()
    psi = int(nodes["effective_sample_size"].iloc[0])
    leaves = nodes[nodes["split_feature"].isna()]
    assert (leaves.groupby("tree_id")["size"].sum() == psi).all()
    assert nodes["depth"].max() <= int(nodes["height_limit"].iloc[0])
    assert nodes["tree_id"].nunique() == 100


def test_bernoulli_sample_bounds(spark, folder, complete_count):
    sample = S.bernoulli_sample(spark, folder)
    k = sample.count()
    assert within_sample_bound(k, complete_count)
    assert sample.select("row_id").distinct().count() == k
    outside = sample.join(complete_features(spark, folder), list(sample.columns), "left_anti").count()
    assert outside == 0


def test_sampled_bins_within_bounds(spark, folder):
    before = {r["freq_bin"]: r["rows"] for r in S.frequency_bin_counts(spark, folder).collect()}
    after = {r["freq_bin"]: r["rows"] for r in S.sampled_bin_counts(spark, folder).collect()}
    assert set(after) <= set(before)
    for b, n in before.items():
        assert within_sample_bound(after.get(b, 0), n)


def test_approximate_boundaries_rank_error(spark, folder, complete_count):
    n = complete_count
    values = sorted(r[0] for r in complete_features(spark, folder).select("species_frequency").collect())
    rows = S.frequency_quantile_boundaries(spark, folder).orderBy("position").collect()
    assert len(rows) == 9
    assert all(a["boundary"] <= b["boundary"] for a, b in zip(rows, rows[1:]))
    import bisect

    for r in rows:
        target = min(max(math.ceil(r["position"] / 8 * n), 1), n)
        lo = bisect.bisect_left(values, r["boundary"]) + 1
        hi = bisect.bisect_right(values, r["boundary"])
        assert lo <= hi and lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_bins_shared_by_equal_frequencies(spark, folder):
    bins = S.frequency_bins(spark, folder)
    assert bins.groupBy("species_frequency").agg(F.countDistinct("freq_bin").alias("k")).filter("k > 1").count() == 0
    assert {r[0] for r in bins.select("freq_bin").distinct().collect()} <= {f"Q{i}" for i in range(1, 9)}


def test_detection_laws(spark, folder, complete_count):
    scored = FJ.detect_anomalies_job(spark, folder).toPandas()
    assert len(scored) == complete_count
    assert ((scored["anomaly_score"] > 0) & (scored["anomaly_score"] <= 1)).all()
    assert (scored.groupby(list(FEATURES))["anomaly_score"].nunique() == 1).all()
    ranks = scored.sort_values("anomaly_score", ascending=False)
    distinct_above = ranks["anomaly_score"].rank(method="dense", ascending=False).astype(int)
    assert (ranks["anomaly_rank"] == distinct_above).all()
    assert ((scored["anomaly_score"] >= 0.6).astype(int) == scored["is_anomaly"]).all()


def test_export_top_rows_are_the_highest(spark, folder):
    whole = FJ.score_whole_export(spark, folder).toPandas()
    kept = J.prepare_observations_job(spark, folder).count()
    assert len(whole) == kept
    top = FJ.export_top_anomalies(spark, folder).toPandas()
    assert len(top) == min(100, kept)
    assert (whole["anomaly_score"] > top["anomaly_score"].min()).sum() <= len(top)
    assert top["anomaly_rank"].max() <= 100


def test_sampled_scoring_bounds(spark, folder, complete_count):
    out = FJ.score_sampled_observations(spark, folder)
    k = out.count()
    assert within_sample_bound(k, complete_count)
    assert out.filter((F.col("anomaly_score") <= 0) | (F.col("anomaly_score") > 1)).count() == 0


def test_prepare_then_sample_bounds(spark, folder):
    sample = FJ.prepare_then_sample_job(spark, folder)
    remaining = (
        J.prepare_observations_job(spark, folder).filter(F.col("taxon_concept_id") != "").count()
    )
    assert within_sample_bound(sample.count(), remaining)
    assert sample.filter(F.col("taxon_concept_id").isNull()).count() == 0


def test_stratified_sample_job_writes_sample_and_bin_reports(spark, folder, complete_count, scratch):
    out = os.path.join(scratch, "strat")
    sample = S.stratified_sample_job(spark, folder, out=out)
    k = sample.count()
    assert within_sample_bound(k, complete_count)
    before = read_current(spark, out, "bins_before").agg(F.sum("rows")).first()[0]
    after = read_current(spark, out, "bins_after").agg(F.sum("rows")).first()[0]
    assert before == complete_count and after == k
