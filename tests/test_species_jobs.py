"""Scores within a species and distances to its other places, against plain versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sightscore.operators.forest import fit_forest, with_scores
from sightscore.operators.group_forests import score_within_groups
from sightscore.operators.nearest import _cube, _cubes_in_reach, nearest_other_place

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def groups(spark):
    """Made up: groups of 1, 2, 40 and 900 rows, and one of equal rows."""
    rng = np.random.default_rng(3)
    sizes = {"one": 1, "two": 2, "few": 40, "many": 900, "equal": 30}
    pdf = pd.DataFrame({"kind": np.repeat(list(sizes), list(sizes.values()))})
    pdf["row_id"] = np.arange(len(pdf)) * 7
    pdf["a"], pdf["b"] = rng.normal(size=len(pdf)), np.round(rng.random(len(pdf)), 1)
    pdf.loc[pdf["kind"] == "equal", FEATURES] = 1.0
    return spark.createDataFrame(pdf).repartition(5)


def test_scores_depend_on_the_own_group_only(groups):
    scored = {r.row_id: r for r in score_within_groups(groups, "kind", FEATURES).collect()}
    assert len(scored) == groups.count()
    few = score_within_groups(groups.filter("kind = 'many' or kind = 'two'").repartition(2), "kind", FEATURES)
    for r in few.collect():
        assert r == scored[r.row_id]
    for r in scored.values():
        if r.kind in ("two", "equal"):
            assert r.anomaly_score == pytest.approx(0.5)
        assert (r.anomaly_score is None) == (r.kind == "one") and r.group_rows > 0


def test_scores_equal_a_forest_of_all_rows_of_the_group(groups):
    # With no more rows than the sample size, every tree has all of them, as in a plain forest.
    few = groups.filter("kind = 'few'")
    plain = with_scores(few, fit_forest(few, features=FEATURES), features=FEATURES)
    both = score_within_groups(groups, "kind", FEATURES).select("row_id", F.col("anomaly_score").alias("s")).join(plain, "row_id")
    assert both.count() == 40 and both.filter("abs(s - anomaly_score) > 1e-9").isEmpty()


def km(a, b):
    (p, q), (r, s) = np.radians(a), np.radians(b)
    h = np.sin((p - r) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((q - s) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(min(1.0, h)))


def test_nearest_place_equals_all_pairs(spark):
    rng = np.random.default_rng(11)
    places = [("a", *p) for p in np.round(rng.uniform([40, -130], [41, -129], (250, 2)), 4)]
    # A crowd within metres, places around both poles and the date line, opposite places, repeats.
    places += [("b", 50 + x, 10 + y) for x, y in np.round(rng.random((300, 2)) / 5000, 6)]
    places += [("b", 50.5, 10.0), ("c", 90.0, 0.0), ("c", 89.999, 170.0), ("c", 89.999, -10.0), ("c", -90.0, 5.0)]
    places += [("d", 0.0, 179.9999), ("d", 0.0, -179.9999), ("d", 0.0, 0.0), ("d", -0.0, 0.0), ("e", 1.0, 1.0), ("e", 1.0, 1.0)]
    places += [("f", 10.0, 20.0), ("f", -10.0, -160.0), ("g", 50.0, -120.0), ("g", 50.0, -120.0), ("g", 51.0, -120.0)]
    places = [(k, float(x), float(y)) for k, x, y in places]
    odd = [("a", None, 1.0), ("a", float("nan"), 1.0), ("a", 91.0, 1.0), ("a", 1.0, 180.5)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(places + odd)], "row_id long, kind string, latitude double, longitude double")
    found = {r.row_id: r.nearest_km for r in nearest_other_place(df, "kind").collect()}
    assert sorted(found) == list(range(len(places)))
    for i, (kind, *at) in enumerate(places):
        want = min((km(at, p[1:]) for p in places if p[0] == kind and list(p[1:]) != at), default=None)
        assert found[i] == (None if want is None else pytest.approx(want, rel=1e-7, abs=1e-9))
    assert found[len(places) - 1] == pytest.approx(111.1949, abs=1e-4)
    assert nearest_other_place(df.limit(0), "kind").isEmpty()


def test_only_cubes_in_reach_are_searched(spark):
    # Made up: the middle of a cube 1/8 wide, with another place near, further off, and none.
    lat, lon = float(np.degrees(np.arcsin(0.0625))), float(np.degrees(np.arctan2(0.3125, 0.9479)))
    places = spark.createDataFrame([("near", lat, lon, 1e-6), ("far", lat, lon, 0.0012), ("none", lat, lon, None)], "kind string, latitude double, longitude double, h double")
    around = _cubes_in_reach(places.select("*", *_cube(3)), 3).groupBy("kind").count()
    found = {r["kind"]: r["count"] for r in around.collect()}
    assert "near" not in found and 0 < found["far"] < 26 and found["none"] == 26
