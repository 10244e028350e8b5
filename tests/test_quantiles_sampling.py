"""Quantile boundaries, bin labels and reproducible Bernoulli samples, on made-up values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sightscore.operators.quantiles import approx_boundaries, exact_boundaries, label_bins
from sightscore.operators.sampling import bernoulli_sample, require_rows


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(5)
    v = rng.choice([0.001, 0.01, 0.02, 0.05, 0.1, 0.3], size=5000, p=[0.05, 0.1, 0.15, 0.2, 0.2, 0.3])
    pdf = pd.DataFrame({"row_id": np.arange(v.size, dtype=np.int64) * 3, "v": v})
    return spark.createDataFrame(pdf).repartition(4).cache()


def numpy_exact(v, bins=8):
    s = np.sort(v)
    n = len(s)
    out = []
    for k in range(bins + 1):
        need = k * n / bins
        out.append(float(s[max(0, math.ceil(need) - 1)]) if k else float(s[0]))
    return out


def test_exact_boundaries_match_definition(values):
    v = values.toPandas()["v"].to_numpy()
    assert exact_boundaries(values, "v", 8) == numpy_exact(v)


def test_approx_boundaries_within_rank_error(values):
    v = np.sort(values.toPandas()["v"].to_numpy())
    n = len(v)
    for k, b in enumerate(approx_boundaries(values, "v", 8, 0.001)):
        target = min(max(math.ceil(k / 8 * n), 1), n)
        lo, hi = np.searchsorted(v, b, "left") + 1, np.searchsorted(v, b, "right")
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_constant_column_is_an_error(spark):
    df = spark.createDataFrame([(1.0,)] * 10, "v double")
    with pytest.raises(ValueError):
        approx_boundaries(df, "v")
    with pytest.raises(ValueError):
        exact_boundaries(df, "v")


def test_bin_labels_right_closed_with_repeats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (0.0,)], "v double")
    got = [r["b"] for r in label_bins(df, "v", [1.0, 2.0, 2.0, 4.0], "b").collect()]
    assert got == ["Q1", "Q1", "Q3", "Q3", "Q3"]


def test_bernoulli_fraction_limits(values):
    with pytest.raises(ValueError):
        bernoulli_sample(values, 0.0, 42, ["row_id"])
    assert bernoulli_sample(values, 1.0, 42, ["row_id"]).count() == values.count()


def test_bernoulli_reproducible_and_bounded(values):
    n = values.count()
    a = {r[0] for r in bernoulli_sample(values, 0.05, 42, ["row_id"]).select("row_id").collect()}
    b = {r[0] for r in bernoulli_sample(values.repartition(9), 0.05, 42, ["row_id"]).select("row_id").collect()}
    assert a == b
    assert abs(len(a) - 0.05 * n) <= 5 * math.sqrt(0.0475 * n) + 2
    c = {r[0] for r in bernoulli_sample(values, 0.05, 43, ["row_id"]).select("row_id").collect()}
    assert c != a


def test_empty_sample_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "row_id long")
    with pytest.raises(ValueError):
        require_rows(bernoulli_sample(df.filter(F.col("row_id") < 0), 0.5, 1, ["row_id"]))
