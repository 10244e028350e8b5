"""Isolation forest: a hand-built forest with known scores, and properties of
fitted forests checked against a plain Python tree walk."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sightscore.functions.pathlength import average_path_length_expr
from sightscore.operators.forest import (
    Forest,
    fit_forest,
    fit_forests,
    flag,
    mean_path_columns,
    packed_rows,
    packed_scores,
    tree_path_lengths,
    with_leaf_path_lengths,
    with_prefix_scores,
    with_scores,
)
from sightscore.operators.sampling import tree_subsamples

FEATS = ("a", "b", "c")

# Hand-built forest over features (x, y), psi = 4:
#   tree 0: x < 5 ? leaf(1) : (y < 2 ? leaf(2) : leaf(1))
#   tree 1: y < 3 ? (x < 7 ? leaf(2) : leaf(1)) : leaf(1)
HAND_NODES = [
    (0, 1, 0, 4, 0, 5.0), (0, 2, 1, 1, None, None), (0, 3, 1, 3, 1, 2.0), (0, 6, 2, 2, None, None),
    (0, 7, 2, 1, None, None),
    (1, 1, 0, 4, 1, 3.0), (1, 2, 1, 3, 0, 7.0), (1, 3, 1, 1, None, None), (1, 4, 2, 2, None, None),
    (1, 5, 2, 1, None, None),
]
HAND_ROWS = [(1, 1.0, 9.0, 0.726211, 1), (2, 5.0, 3.0, 0.618863, 1), (3, 8.0, 2.0, 0.527383, 0), (4, 5.0, 1.0, 0.382992, 0)]


def hand_forest(spark):
    nodes = spark.createDataFrame(
        HAND_NODES, "tree_id int, node_id long, depth int, size int, split_feature int, split_value double"
    )
    pdf = with_leaf_path_lengths(nodes).toPandas()
    return Forest(pdf, n_trees=2, sample_size=4, height_limit=2, features=("x", "y"))


def test_hand_built_forest_scores_and_flags(spark):
    forest = hand_forest(spark)
    rows = spark.createDataFrame([r[:3] for r in HAND_ROWS], "id long, x double, y double")
    out = with_scores(rows, forest).withColumn("flag", flag("anomaly_score", 0.60)).orderBy("id").collect()
    for r, (_, _, _, score, fl) in zip(out, HAND_ROWS):
        assert r["anomaly_score"] == pytest.approx(score, abs=1e-6)
        assert r["flag"] == fl


def test_hand_built_forest_paths_per_tree(spark):
    forest = hand_forest(spark)
    rows = spark.createDataFrame([r[:3] for r in HAND_ROWS], "id long, x double, y double")
    paths = {(r["id"], r["tree_id"]): r["path_length"] for r in tree_path_lengths(rows, forest, "id").collect()}
    assert paths[(1, 0)] == 1.0 and paths[(1, 1)] == 1.0
    assert paths[(4, 0)] == pytest.approx(3.0) and paths[(4, 1)] == pytest.approx(3.0)
    assert paths[(3, 1)] == pytest.approx(2.0)


def test_flag_at_exact_threshold(spark):
    df = spark.createDataFrame([(0.6,), (0.5999999,)], "s double")
    assert [r[0] for r in df.select(flag("s", 0.60)).collect()] == [1, 0]


def make_rows(spark, n=1500, seed=3, outliers=5, copies=20):
    """Made-up feature rows: a Gaussian cloud, a few far-away outliers, and
    exact copies of some rows under new ids."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, len(FEATS)))
    X[:outliers] += 12.0
    X = np.vstack([X, X[outliers : outliers + copies]])
    label = rng.integers(0, 2, size=X.shape[0])
    pdf = pd.DataFrame(X, columns=list(FEATS))
    pdf.insert(0, "row_id", np.arange(X.shape[0], dtype=np.int64) * 7 + 1)
    pdf["reviewed"] = label.astype(np.int32)
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def rows(spark):
    return make_rows(spark).cache()


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows, n_trees=20, sample_size=64, seed=11, features=FEATS)


def walk(nodes: pd.DataFrame, x, c: dict[int, float]) -> float:
    """Plain walk of one tree, for comparison; ``c`` has c(n) for each leaf size."""
    by_id = {int(r.node_id): r for r in nodes.itertuples()}
    nid = 1
    while True:
        r = by_id[nid]
        if pd.isna(r.split_feature):
            return r.depth + c[int(r.size)]
        nid = 2 * nid if x[int(r.split_feature)] < r.split_value else 2 * nid + 1


def test_tree_samples_are_exact_and_distinct(rows):
    n = rows.count()
    s = tree_subsamples(rows, FEATS, 20, [64, 2000], 11, "row_id", n)
    counts = s.groupBy("sample_size", "tree_id").agg(F.count("*").alias("k"), F.countDistinct("row_id").alias("d"))
    got = {(r["sample_size"], r["tree_id"]): (r["k"], r["d"]) for r in counts.collect()}
    assert len(got) == 40
    for (size, _), (k, d) in got.items():
        assert k == d == min(size, n)


def test_forest_structure(forest):
    nodes = forest.nodes
    leaves = nodes[nodes["split_feature"].isna()]
    assert set(leaves.groupby("tree_id")["size"].sum()) == {64}
    assert nodes["depth"].max() <= forest.height_limit == 6
    assert nodes["tree_id"].nunique() == 20
    ids = set(zip(nodes["tree_id"], nodes["node_id"]))
    for r in nodes[nodes["split_feature"].notna()].itertuples():
        assert (r.tree_id, 2 * r.node_id) in ids and (r.tree_id, 2 * r.node_id + 1) in ids


def test_scores_match_plain_walk(spark, rows, forest):
    sample = rows.orderBy("row_id").limit(200).toPandas()
    got = with_scores(spark.createDataFrame(sample), forest, features=FEATS).toPandas().set_index("row_id")
    trees = {t: g for t, g in forest.nodes.groupby("tree_id")}
    c = {r["id"]: r["c"] for r in spark.range(65).select("id", average_path_length_expr("id").alias("c")).collect()}
    for r in sample.itertuples():
        x = [getattr(r, f) for f in FEATS]
        mean = sum(walk(trees[t], x, c) for t in sorted(trees)) / len(trees)
        expected = 2.0 ** (-mean / c[64])
        assert got.loc[r.row_id, "anomaly_score"] == pytest.approx(expected, rel=1e-12)


def test_scores_in_range_and_copies_equal(rows, forest):
    scored = with_scores(rows, forest, features=FEATS).toPandas()
    assert ((scored["anomaly_score"] > 0) & (scored["anomaly_score"] <= 1)).all()
    key = scored[list(FEATS)].round(12).astype(str).agg("|".join, axis=1)
    spread = scored.groupby(key)["anomaly_score"].nunique()
    assert (spread == 1).all()


def test_planted_outliers_score_highest(rows, forest):
    scored = with_scores(rows, forest, features=FEATS).toPandas().set_index("row_id")
    outlier_ids = [i * 7 + 1 for i in range(5)]
    rest = scored.drop(index=outlier_ids)
    assert scored.loc[outlier_ids, "anomaly_score"].min() > rest["anomaly_score"].quantile(0.99)


def test_label_has_no_effect(rows, forest):
    flipped = rows.withColumn("reviewed", 1 - F.col("reviewed"))
    other = fit_forest(flipped, n_trees=20, sample_size=64, seed=11, features=FEATS)
    pd.testing.assert_frame_equal(
        forest.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
        other.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
    )


def test_same_seed_any_partitioning(rows, forest):
    other = fit_forest(rows.repartition(5), n_trees=20, sample_size=64, seed=11, features=FEATS)
    a = forest.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    b = other.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_smaller_forest_is_prefix(rows, forest):
    small = fit_forest(rows, n_trees=7, sample_size=64, seed=11, features=FEATS)
    a = small.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    b = forest.nodes[forest.nodes["tree_id"] < 7].sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_prefix_scores_equal_smaller_forests(spark, rows, forest):
    pre = with_prefix_scores(rows, forest, [5, 20], features=FEATS)
    five = with_scores(rows, forest.prefix(5), features=FEATS, out="s5")
    joined = pre.filter("n_trees = 5").join(five.select("row_id", "s5"), "row_id")
    assert joined.filter(F.abs(F.col("anomaly_score") - F.col("s5")) > 1e-12).count() == 0
    full = with_scores(rows, forest, features=FEATS, out="s20")
    joined = pre.filter("n_trees = 20").join(full.select("row_id", "s20"), "row_id")
    assert joined.filter(F.col("anomaly_score") != F.col("s20")).count() == 0


def test_sample_size_two_scores_half(rows):
    f = fit_forest(rows, n_trees=5, sample_size=2, seed=1, features=FEATS)
    assert {r[0] for r in with_scores(rows, f, features=FEATS).select("anomaly_score").distinct().collect()} == {0.5}


def test_identical_rows_score_half(spark):
    df = spark.createDataFrame([(i, 1.0, 2.0, 3.0) for i in range(50)], "row_id long, a double, b double, c double")
    f = fit_forest(df, n_trees=4, sample_size=16, seed=1, features=FEATS)
    assert set(f.nodes["node_id"]) == {1}
    scores = [r[0] for r in with_scores(df, f, features=FEATS).select("anomaly_score").collect()]
    assert all(abs(s - 0.5) < 1e-9 for s in scores)


def test_parameter_errors(spark, rows):
    with pytest.raises(ValueError):
        fit_forest(rows, n_trees=0, sample_size=64, features=FEATS)
    with pytest.raises(ValueError):
        fit_forest(rows, n_trees=5, sample_size=1, features=FEATS)
    one = spark.createDataFrame([(1, 1.0, 2.0, 3.0)], "row_id long, a double, b double, c double")
    with pytest.raises(ValueError):
        fit_forest(one, n_trees=5, sample_size=4, features=FEATS)


def test_small_input_clamps_sample_size(spark):
    df = spark.createDataFrame([(i, float(i), float(i % 3), 1.0) for i in range(10)], "row_id long, a double, b double, c double")
    f = fit_forest(df, n_trees=3, sample_size=256, seed=2, features=FEATS)
    assert f.sample_size == 10 and f.height_limit == 4


def test_grid_forests_share_one_fit(rows):
    forests = fit_forests(rows, 6, [4, 64], seed=11, features=FEATS)
    assert sorted(forests) == [4, 64]
    assert forests[4].height_limit == 2 and forests[64].height_limit == 6


def test_mean_path_chunked_equals_whole(spark, rows, forest, monkeypatch):
    import sightscore.operators.forest as fo

    whole = rows.select("row_id", mean_path_columns(spark, forest, features=FEATS)[0].alias("m")).toPandas()
    monkeypatch.setattr(fo, "MAX_BROADCAST_NODES", 200)
    chunked_forest = Forest(forest.nodes, forest.n_trees, forest.sample_size, forest.height_limit, FEATS)
    chunked = rows.select("row_id", mean_path_columns(spark, chunked_forest, features=FEATS)[0].alias("m")).toPandas()
    assert len(chunked_forest._chunks) > 1
    merged = whole.merge(chunked, on="row_id")
    assert (merged["m_x"] == merged["m_y"]).all()
    assert not math.isnan(merged["m_x"].iloc[0])


def test_shared_grid_equals_separate_experiments(spark, rows):
    from sightscore.plans.forest_jobs import experiment_grid, experiment_input, run_experiment

    data = experiment_input(rows, FEATS)
    grid = {
        (r["n_trees"], r["sample_size"]): r
        for r in experiment_grid(data, tree_grid=(3, 6), sample_grid=(4, 16), seed=5, features=FEATS).collect()
    }
    assert len(grid) == 4
    for t in (3, 6):
        for s in (4, 16):
            one = run_experiment(data, t, s, seed=5, features=FEATS)
            shared = grid[(t, s)]
            assert shared["auc"] == pytest.approx(one["auc"], abs=1e-12)
            for k in ("score_mean", "score_std", "score_min", "score_median", "score_max"):
                assert shared[k] == pytest.approx(one[k], rel=1e-12, abs=1e-12)
            assert shared["train_time_sec"] is None and one["train_time_sec"] > 0


def test_packs_have_the_scores_of_single_rows(spark, rows, monkeypatch):
    import sightscore.operators.forest as fo

    monkeypatch.setattr(fo, "PACK_ROWS", 70)
    monkeypatch.setattr(fo, "MAX_BROADCAST_NODES", 200)
    n = rows.count()
    forest = fit_forest(rows, 12, 32, seed=3, features=FEATS, n_rows=n)
    packs = packed_scores(packed_rows(rows, FEATS, "reviewed", n), forest).collect()
    assert len(packs) >= n / 70
    got = sorted((s, y) for p in packs for s, y in zip(np.frombuffer(p.scores), np.frombuffer(p.labels, np.int8)))
    want = sorted(tuple(r) for r in with_scores(rows, forest, features=FEATS).select("anomaly_score", "reviewed").collect())
    assert np.array(got) == pytest.approx(np.array(want), rel=1e-14)
    with pytest.raises(Exception, match="must be 0 or 1"):
        packed_rows(rows.withColumn("reviewed", F.lit(2)), FEATS, "reviewed", n)


def test_timed_grid_equals_separate_experiments(spark, rows, monkeypatch):
    from sightscore.plans import forest_jobs
    from sightscore.plans.forest_jobs import experiment_input, run_experiment, timed_grid

    data, drawn_from = experiment_input(rows, FEATS), []
    with monkeypatch.context() as m:
        m.setattr(forest_jobs, "fit_forest", lambda df, *a, **k: drawn_from.append(df) or fit_forest(df, *a, **k))
        grid = timed_grid(data, tree_grid=(3, 6), sample_grid=(4, 16), seed=5, features=FEATS).collect()
    # Each point draws its own samples, from stored columns.
    assert len(drawn_from) == 4 and all(df.inputFiles() for df in drawn_from)
    assert sorted((r["n_trees"], r["sample_size"]) for r in grid) == [(3, 4), (3, 16), (6, 4), (6, 16)]
    for point in grid:
        one = run_experiment(data, point["n_trees"], point["sample_size"], seed=5, features=FEATS)
        for k in ("auc", "score_mean", "score_std", "score_min", "score_median", "score_max"):
            assert point[k] == pytest.approx(one[k], rel=1e-12, abs=1e-12)
        assert point["train_time_sec"] > 0 and point["eval_time_sec"] > 0


def test_sizes_above_the_row_count_share_one_forest(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.random((97, 6)), columns=list("abcdef"))
    pdf.insert(0, "row_id", np.arange(97))
    forests = fit_forests(spark.createDataFrame(pdf), 7, [64, 97, 128, 4096], seed=42, features=list("abcdef"))
    assert [f.sample_size for f in forests.values()] == [64, 97, 97, 97]
    assert forests[97].nodes.equals(forests[128].nodes) and forests[97].nodes.equals(forests[4096].nodes)
    assert not forests[64].nodes.equals(forests[97].nodes)
