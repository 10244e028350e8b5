"""Exact rank, running totals, median, AUC, histogram and threshold sweep,
each checked against a direct computation on made-up values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sightscore.operators.evaluation import histogram, roc_auc, score_report, score_summary, threshold_sweep
from sightscore.operators.ordering import dense_rank_desc, exact_median, ranks_within, running_totals, top_rows


@pytest.fixture(scope="module")
def scores(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.random(3000), 3)  # many ties
    values[:900] = 0.5  # one value held by a large share of rows
    labels = rng.integers(0, 2, size=values.size)
    groups = rng.integers(0, 3, size=values.size)
    pdf = pd.DataFrame({"id": np.arange(values.size), "s": values, "y": labels.astype(np.int32), "g": groups})
    return spark.createDataFrame(pdf).repartition(6).cache()


def test_dense_rank_matches_window(scores):
    ours = dense_rank_desc(scores, "s", "r").select("id", "r")
    plain = scores.select("id", F.dense_rank().over(Window.orderBy(F.col("s").desc())).alias("p"))
    bad = ours.join(plain, "id").filter(F.col("r") != F.col("p"))
    assert bad.count() == 0
    assert ours.count() == scores.count()


def test_dense_rank_small_example(spark):
    df = spark.createDataFrame([(1, 0.9), (2, 0.8), (3, 0.8), (4, 0.7)], "id long, s double")
    got = {r["id"]: r["r"] for r in dense_rank_desc(df, "s", "r").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3}
    top = ranks_within(top_rows(df, 2, [F.col("s").desc(), F.col("id")]), "s", "r").collect()
    assert [(r["id"], r["r"]) for r in top] == [(1, 1), (2, 2)]


def test_dense_rank_by_group_and_its_plan(spark, scores):
    ours = dense_rank_desc(scores, "s", "r", by=["g"]).select("id", "r")
    plain = scores.select("id", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("s").desc())).alias("p"))
    assert ours.join(plain, "id").filter("r = p").count() == scores.count() == ours.count()
    # Values held by many rows are never sorted or joined by value.
    text = dense_rank_desc(scores, "s", "r")._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in text and "[s" not in "".join(line for line in text.splitlines() if "Join" in line)


def test_running_totals_by_group(scores):
    d = scores.groupBy("g", "s").agg(F.count("*").alias("n"))
    got = running_totals(d, "s", ["n"], by=["g"]).toPandas().sort_values(["g", "s"])
    for _, part in got.groupby("g"):
        expected = part["n"].cumsum() - part["n"]
        assert (part["n_before"].to_numpy() == expected.to_numpy()).all()
        assert (part["distinct_before"].to_numpy() == np.arange(len(part))).all()


def test_running_totals_descending(scores):
    d = scores.groupBy("s").agg(F.count("*").alias("n"))
    got = running_totals(d, "s", ["n"], descending=True).toPandas().sort_values("s", ascending=False)
    assert (got["n_before"].to_numpy() == (got["n"].cumsum() - got["n"]).to_numpy()).all()


def test_median_matches_numpy(scores):
    pdf = scores.toPandas()
    assert exact_median(scores, "s").first()[0] == pytest.approx(float(np.median(pdf["s"])))
    odd = scores.filter("id > 0")
    assert exact_median(odd, "s").first()[0] == pytest.approx(float(np.median(pdf["s"][pdf["id"] > 0])))
    by = {r["g"]: r["median"] for r in exact_median(scores, "s", ["g"]).collect()}
    for g, part in pdf.groupby("g"):
        assert by[g] == pytest.approx(float(np.median(part["s"])))


def test_summary_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "s double")
    r = score_summary(df, "s").first()
    assert (r["rows"], r["score_mean"], r["score_median"], r["score_min"], r["score_max"]) == (4, 2.5, 2.5, 1.0, 4.0)
    assert r["score_std"] == pytest.approx(1.118033989)


def brute_auc(s, y):
    pos = s[y == 1]
    neg = s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_counting(scores):
    pdf = scores.toPandas()
    r = roc_auc(scores, "s", "y").first()
    assert r["auc"] == pytest.approx(brute_auc(pdf["s"].to_numpy(), pdf["y"].to_numpy()), abs=1e-12)
    assert r["positives"] == int(pdf["y"].sum())
    by = {x["g"]: x["auc"] for x in roc_auc(scores, "s", "y", by=["g"]).collect()}
    for g, part in pdf.groupby("g"):
        assert by[g] == pytest.approx(brute_auc(part["s"].to_numpy(), part["y"].to_numpy()), abs=1e-12)


def test_auc_examples(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert roc_auc(df, "s", "y").first()["auc"] == pytest.approx(0.875)
    tied = spark.createDataFrame([(0.3, 0), (0.3, 1)], "s double, y int")
    assert roc_auc(tied, "s", "y").first()["auc"] == pytest.approx(0.5)
    single = spark.createDataFrame([(0.3, 1), (0.4, 1)], "s double, y int")
    assert roc_auc(single, "s", "y").first()["auc"] is None


def test_auc_rejects_other_labels(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 2)], "s double, y int")
    with pytest.raises(Exception, match="must be 0 or 1"):
        roc_auc(df, "s", "y").collect()


def test_histogram_matches_numpy(scores):
    pdf = scores.toPandas()
    got = histogram(scores, "s", 40).orderBy("bin").toPandas()
    counts, edges = np.histogram(pdf["s"], bins=40)
    assert got["count"].tolist() == counts.tolist()
    assert got["lower"].to_numpy() == pytest.approx(edges[:-1])
    assert got["upper"].to_numpy() == pytest.approx(edges[1:])


def test_histogram_small_cases(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "s double")
    assert [r["count"] for r in histogram(df, "s", 2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(0.5,)] * 3, "s double")
    rows = histogram(const, "s", 40).orderBy("bin").collect()
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 1.0
    assert [r["bin"] for r in rows if r["count"]] == [21]


def test_threshold_sweep(spark):
    df = spark.createDataFrame([(0.5, 1), (0.6, 0), (0.7, 1), (0.2, 0)], "s double, y int")
    got = {r["threshold"]: r for r in threshold_sweep(df, "s", "y", [0.5, 0.6, 0.8]).collect()}
    assert (got[0.5]["flagged"], got[0.5]["true_flags"]) == (3, 2)
    assert got[0.6]["precision"] == 0.5 and got[0.6]["recall"] == 0.5
    assert got[0.8]["flagged"] == 0 and got[0.8]["precision"] is None


def test_score_report_equals_separate_measures(scores):
    rep = {r["g"]: r for r in score_report(scores, "s", "y", by=["g"]).collect()}
    auc = {r["g"]: r["auc"] for r in roc_auc(scores, "s", "y", by=["g"]).collect()}
    summ = {r["g"]: r for r in score_summary(scores, "s", by=["g"]).collect()}
    for g in rep:
        assert rep[g]["auc"] == pytest.approx(auc[g], abs=1e-12)
        for k in ("rows", "score_min", "score_max", "score_median"):
            assert rep[g][k] == summ[g][k]
        assert rep[g]["score_mean"] == pytest.approx(summ[g]["score_mean"], rel=1e-12)
        assert rep[g]["score_std"] == pytest.approx(summ[g]["score_std"], rel=1e-9)
    whole = score_report(scores, "s", "y").first()
    pdf = scores.toPandas()
    assert whole["score_median"] == pytest.approx(float(np.median(pdf["s"])))
    assert whole["score_std"] == pytest.approx(float(np.std(pdf["s"])), rel=1e-9)


def test_auc_matches_mllib_without_binning(scores):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scores.select(F.col("s").alias("rawPrediction"), F.col("y").cast("double").alias("label"))
    mllib = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(data)
    assert roc_auc(scores, "s", "y").first()["auc"] == pytest.approx(mllib, abs=1e-12)
