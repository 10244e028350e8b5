"""Evaluation of scores: ROC AUC, summaries, histograms, thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.operators.ordering import exact_median, running_totals
from sightscore.sources.workspace import materialize


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per ``by`` group, label 1 positive.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2),
    divided by P * Q; ties count one half, and it is null when a class is
    absent. Labels other than 0 and 1 fail the job. Scores are pre-aggregated
    to (score, positives, negatives) before any ordering.
    """
    lab = F.col(label)
    checked = F.when(lab.isin(0, 1), lab).otherwise(
        F.raise_error(F.lit(f"label {label} must be 0 or 1")).cast("int")
    )
    counts = df.groupBy(*by, score).agg(
        F.sum(F.when(checked == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(checked == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    ordered = running_totals(counts, score, ("_neg",), by)
    area = F.sum(F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg") / 2.0))
    agg = ordered.groupBy(*by).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        area.alias("_area"),
    )
    pq = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *by,
        "positives",
        "negatives",
        F.when(pq > 0, F.col("_area") / pq).alias("auc"),
    )


def score_summary(df: DataFrame, score: str, by: Sequence[str] = (), prefix: str = "score_") -> DataFrame:
    """Rows, mean, population standard deviation, min, exact median and max."""
    s = F.col(score)
    base = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s).alias(f"{prefix}mean"),
        F.stddev_pop(s).alias(f"{prefix}std"),
        F.min(s).alias(f"{prefix}min"),
        F.max(s).alias(f"{prefix}max"),
    )
    med = exact_median(df, score, by, out=f"{prefix}median")
    if by:
        out = base.join(med, list(by), "left")
    else:
        out = base.withColumn(f"{prefix}median", med.select(f"{prefix}median").scalar())
    return out.select(
        *by,
        "rows",
        f"{prefix}mean",
        f"{prefix}std",
        f"{prefix}min",
        f"{prefix}median",
        f"{prefix}max",
    )


def histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """Equal-width bins over the observed [min, max] with row counts.

    Bin i (1..bins) covers [lower, upper), the last also includes the maximum;
    a constant column is widened by 0.5 on each side. Empty bins are listed
    with count 0. The range is a pair of scalar subqueries, so the values are
    not collected.
    """
    spark: SparkSession = df.sparkSession
    v = F.col(value)
    stats = df.select(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo0 = stats.select("lo").scalar()
    hi0 = stats.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= bins, hi).otherwise(lo + i * width)

    guess = F.least(F.greatest(F.floor((v - lo) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when(v < edge(guess), guess - 1)
        .when((v >= edge(guess + 1)) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    counted = df.filter(v.isNotNull()).groupBy((fixed + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    idx = F.col("bin") - 1
    return (
        all_bins.join(counted, "bin", "left")
        .select(
            F.col("bin").cast("int"),
            (lo + idx * width).alias("lower"),
            edge(idx + 1).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def threshold_sweep(df: DataFrame, score: str, label: str, thresholds: Sequence[float]) -> DataFrame:
    """Per threshold: rows flagged (score >= threshold), flagged positives,
    precision and recall against the label -- all thresholds in one pass."""
    s = F.col(score)
    pos = F.col(label) == 1
    aggs = [F.count_if(pos).alias("_p")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(s >= F.lit(float(t))).alias(f"f{i}"), F.count_if((s >= F.lit(float(t))) & pos).alias(f"t{i}")]
    totals = df.agg(*aggs)
    stack = ", ".join(f"CAST({float(t)!r} AS DOUBLE), f{i}, t{i}" for i, t in enumerate(thresholds))
    rows = totals.selectExpr("_p", f"stack({len(thresholds)}, {stack}) as (threshold, flagged, true_flags)")
    return rows.select(
        "threshold",
        F.col("flagged").cast("long"),
        F.col("true_flags").cast("long"),
        F.when(F.col("flagged") > 0, F.col("true_flags") / F.col("flagged")).alias("precision"),
        F.when(F.col("_p") > 0, F.col("true_flags") / F.col("_p")).alias("recall"),
    )


def score_report(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """ROC AUC and score statistics per ``by`` group from one ordered table.

    Rows are reduced to one row per (group, score) with row, positive and
    negative counts; that table is ordered once (see :func:`running_totals`)
    and gives everything: rows, positives, negatives, AUC, mean, population
    deviation, min, exact median and max. Labels other than 0 and 1 fail.
    """
    lab = F.col(label)
    checked = F.when(lab.isin(0, 1), lab).otherwise(
        F.raise_error(F.lit(f"label {label} must be 0 or 1")).cast("int")
    )
    counts = df.groupBy(*by, score).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(checked == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(checked == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    # Read by the totals, the spread and the median below: written once.
    ordered = materialize(running_totals(counts, score, ("_n", "_neg"), by))
    s = F.col(score)
    n = F.col("_n").cast("double")
    totals = ordered.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        (F.sum(s * n) / F.sum(n)).alias("score_mean"),
        F.min(s).alias("score_min"),
        F.max(s).alias("score_max"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg") / 2.0)).alias("_area"),
    )
    if by:
        staged = ordered.join(totals.select(*by, "rows", "score_mean"), list(by))
    else:
        staged = ordered.withColumns(
            {"rows": totals.select("rows").scalar(), "score_mean": totals.select("score_mean").scalar()}
        )
    lo = F.floor((F.col("rows") + 1) / 2)
    hi = F.floor(F.col("rows") / 2) + 1
    start = F.col("_n_before")
    end = F.col("_n_before") + F.col("_n")
    middle = ((start < lo) & (lo <= end)) | ((start < hi) & (hi <= end))
    spread = staged.groupBy(*by).agg(
        F.sqrt(F.sum(n * (s - F.col("score_mean")) ** 2) / F.sum(n)).alias("score_std"),
        F.avg(F.when(middle, s)).alias("score_median"),
    )
    pq = F.col("positives").cast("double") * F.col("negatives").cast("double")
    out = totals.join(spread, list(by)) if by else totals.withColumns(
        {"score_std": spread.select("score_std").scalar(), "score_median": spread.select("score_median").scalar()}
    )
    return out.select(
        *by,
        F.col("rows").cast("long"),
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when(pq > 0, F.col("_area") / pq).alias("auc"),
        "score_mean",
        "score_std",
        "score_min",
        "score_median",
        "score_max",
    )
