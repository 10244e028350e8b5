"""Average path length c(n) and the score formula."""

import pytest

from sightscore.functions.pathlength import average_path_length_expr, score_from_mean_path

KNOWN = {0: 0.0, 1: 0.0, 2: 1.0, 3: 1.666666667, 4: 2.166666667, 11: 4.039754690, 12: 4.116888542, 256: 10.244770920}


def test_known_values(spark):
    df = spark.createDataFrame([(n,) for n in KNOWN], "n int")
    got = {r["n"]: r["c"] for r in df.select("n", average_path_length_expr("n").alias("c")).collect()}
    assert got == pytest.approx(KNOWN, abs=1e-9)


def test_score_of_two_row_samples_is_half(spark):
    df = spark.createDataFrame([(1.0,)], "m double")
    assert df.select(score_from_mean_path("m", 2).alias("s")).first()["s"] == 0.5
    assert df.select(score_from_mean_path("m", 1).alias("s")).first()["s"] == 0.0
