"""Quantile boundaries and the bins they define."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightscore.config import FREQUENCY_BINS, QUANTILE_RELATIVE_ERROR
from sightscore.functions.bins import quantile_bin_label
from sightscore.operators.ordering import running_totals

BOUNDARY_SCHEMA = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("boundary", T.DoubleType())]
)


def _check_distinct(bounds: list[float]) -> list[float]:
    if len(set(bounds)) < 2:
        raise ValueError("fewer than two distinct quantile boundaries; the column cannot be binned")
    return bounds


def approx_boundaries(
    df: DataFrame,
    column: str,
    bins: int = FREQUENCY_BINS,
    relative_error: float = QUANTILE_RELATIVE_ERROR,
) -> list[float]:
    """Values at quantiles 0, 1/bins, ..., 1 from Spark's mergeable quantile
    sketch (rank error at most ``relative_error`` x N). Each boundary is a
    value present in the column; fewer than two distinct ones is an error."""
    probs = [k / bins for k in range(bins + 1)]
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.select(F.percentile_approx(column, probs, accuracy).alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("no values to compute quantiles from")
    return _check_distinct([float(v) for v in row["b"]])


def exact_boundaries_frame(df: DataFrame, column: str, bins: int = FREQUENCY_BINS) -> DataFrame:
    """Exact quantile boundaries as rows (position, boundary): for position k
    the smallest value v with at least k/bins of the rows <= v.

    Built from per-value counts with exact running totals, so no value list is
    gathered in one place.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    ordered = running_totals(counts, column, ("_n",)).withColumn("_total", total)
    first = F.expr(f"({bins} * _n_before) div _total + 1")
    last = F.expr(f"({bins} * (_n_before + _n)) div _total")
    positions = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    positions = F.when(F.col("_n_before") == 0, F.concat(F.array(F.lit(0).cast("bigint")), positions)).otherwise(
        positions
    )
    exploded = ordered.select(F.explode(positions).alias("_pos"), F.col(column).cast("double").alias("boundary"))
    return exploded.select(F.col("_pos").cast("int").alias("position"), "boundary")


def exact_boundaries(df: DataFrame, column: str, bins: int = FREQUENCY_BINS) -> list[float]:
    """Exact boundaries as a list of ``bins + 1`` values (see
    :func:`exact_boundaries_frame`); fewer than two distinct ones is an error."""
    rows = exact_boundaries_frame(df, column, bins).collect()
    by_pos = {r["position"]: r["boundary"] for r in rows}
    if len(by_pos) != bins + 1:
        raise ValueError("no values to compute quantiles from")
    return _check_distinct([by_pos[k] for k in range(bins + 1)])


def boundaries_frame(spark: SparkSession, bounds: list[float]) -> DataFrame:
    return spark.createDataFrame([(i, float(b)) for i, b in enumerate(bounds)], BOUNDARY_SCHEMA)


def label_bins(df: DataFrame, column: str, bounds: list[float], out: str = "freq_bin") -> DataFrame:
    """Add the ``Q1``..``Qk`` label of each row (right-closed intervals)."""
    return df.withColumn(out, quantile_bin_label(column, bounds))


def bin_counts(df: DataFrame, bin_col: str = "freq_bin") -> DataFrame:
    """Rows per bin label, in label order."""
    return df.groupBy(bin_col).agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.expr(f"CAST(substr({bin_col}, 2) AS INT)")
    )
