"""Exact order statistics without a single-partition sort.

A window ordered over a whole table runs in one task. The functions here get
the same exact answers from the table's *distinct values*: values are first
pre-aggregated (partial aggregation collapses a value shared by a third of the
rows before the shuffle), then cut into ranges whose literal boundaries come
from a quantile sketch. Running totals are computed inside each range in
parallel, and each range adds the totals of the ranges before it, which form
a table of at most one row per range. Equal values always fall in the same
range, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightscore.sources.workspace import materialize


def _default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _search_ranges(df: DataFrame, bounds: Column, n_bounds: int, v: Column, descending: bool) -> DataFrame:
    """Set ``_range`` to the range of ``v`` among sorted ``bounds`` by binary
    search: the number of bounds below v (ascending) or above it (descending).

    One small projection per halving step, so each value costs log2(ranges)
    comparisons; equal values always land in the same range.
    """
    below = (lambda b: b <= v) if descending else (lambda b: b < v)
    step = 1
    while step * 2 <= n_bounds:
        step *= 2
    while step >= 1:
        cand = F.col("_range") + F.lit(step)
        probe = F.try_element_at(bounds, cand)
        df = df.withColumn(
            "_range",
            F.when((cand <= F.lit(n_bounds)) & F.coalesce(below(probe), F.lit(False)), cand).otherwise(F.col("_range")),
        )
        step //= 2
    if descending:
        df = df.withColumn("_range", F.lit(n_bounds) - F.col("_range"))
    return df


def running_totals(
    distinct: DataFrame,
    value: str,
    sums: Sequence[str] = (),
    by: Sequence[str] = (),
    descending: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``distinct_before`` and ``<s>_before`` for every ``s`` in ``sums``.

    ``distinct`` has one row per (``by``, ``value``). For each row the new
    columns hold the number of rows, and the sums of ``sums``, over rows of the
    same ``by`` group that come strictly before it in the order of ``value``
    (descending when asked).
    """
    n_ranges = ranges or _default_ranges(distinct)
    # Read three times below (sketch, running sums, range totals); written once
    # so an expensive input such as scoring is not recomputed for each.
    distinct = materialize(distinct)
    v = F.col(value)
    staged = distinct.withColumn("_range", F.lit(0))
    if n_ranges > 1:
        probs = [i / n_ranges for i in range(1, n_ranges)]
        bounds = distinct.select(F.percentile_approx(value, probs, 10 * n_ranges)).scalar()
        staged = _search_ranges(staged, bounds, len(probs), v, descending)
    order = v.desc() if descending else v.asc()
    before = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = Window.partitionBy(*by, "_range").orderBy(order)
    local = staged.select(
        "*",
        (F.row_number().over(numbered) - 1).alias("_l_distinct"),
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"_l_{s}") for s in sums],
    )
    totals = staged.groupBy(*by, "_range").agg(
        F.count(F.lit(1)).alias("_t_distinct"), *[F.sum(s).alias(f"_t_{s}") for s in sums]
    )
    prior = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_range",
        F.coalesce(F.sum("_t_distinct").over(prior), F.lit(0)).alias("_o_distinct"),
        *[F.coalesce(F.sum(f"_t_{s}").over(prior), F.lit(0)).alias(f"_o_{s}") for s in sums],
    )
    if not by:
        # At most one row per range: a bounded broadcast.
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, [*by, "_range"])
    out = joined.withColumn("distinct_before", F.col("_l_distinct") + F.col("_o_distinct"))
    for s in sums:
        out = out.withColumn(f"{s}_before", F.col(f"_l_{s}") + F.col(f"_o_{s}"))
    return out.drop("_range", "_l_distinct", "_o_distinct", *[f"_l_{s}" for s in sums], *[f"_o_{s}" for s in sums])


def dense_rank_desc(df: DataFrame, value: str, out: str = "anomaly_rank", by: Sequence[str] = ()) -> DataFrame:
    """Add a dense rank by descending ``value`` (1 = highest; ties share a rank,
    no gaps), exact over the whole table or over each ``by`` group.

    Rows are shuffled once, by value range, ranked inside it, and moved on by the
    number of distinct values in the ranges before. The boundaries, among which
    are all values held by many rows, are ranges of their own. Their rows need no
    order, so they stay spread over tasks. ``df`` is read three times; pass a
    written table.
    """
    n_ranges = _default_ranges(df)
    probs = [i / n_ranges for i in range(1, n_ranges)] or [0.5]
    bounds = df.select(F.percentile_approx(value, probs, 10 * n_ranges)).scalar()
    staged = _search_ranges(df.withColumn("_range", F.lit(0)), bounds, len(probs), F.col(value), descending=True)
    at_bound = F.get(bounds, F.lit(len(probs) - 1) - F.col("_range")) == F.col(value)
    # Values between two bounds come before the lower one.
    staged = staged.withColumn("_range", F.col("_range") * 2 + F.coalesce(at_bound, F.lit(False)).cast("int"))
    staged = staged.withColumn("_spread", F.when(F.col("_range") % 2 == 1, F.spark_partition_id()).otherwise(-1))
    inside = Window.partitionBy(*by, "_range", "_spread").orderBy(F.col(value).desc())
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.select(*by, "_range", value).distinct().groupBy(*by, "_range").agg(F.count("*").alias("_n"))
    offsets = offsets.select(*by, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not by:
        # At most two rows per range: a bounded broadcast.
        offsets = F.broadcast(offsets)
    ranked = staged.withColumn(out, F.dense_rank().over(inside)).join(offsets, [*by, "_range"])
    return ranked.select(*df.columns, (F.col(out) + F.col("_offset")).cast("long").alias(out))


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Median of ``value`` per ``by`` group: the middle value, or the mean of the
    two middle values for an even count. Nulls are ignored."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = running_totals(counts, value, ("_n",), by)
    sizes = counts.groupBy(*by).agg(F.sum("_n").alias("_size"))
    if not by:
        ordered = ordered.withColumn("_size", sizes.select("_size").scalar())
    else:
        ordered = ordered.join(sizes, list(by))
    lo = F.floor((F.col("_size") + 1) / 2)
    hi = F.floor(F.col("_size") / 2) + 1
    start = F.col("_n_before")
    end = F.col("_n_before") + F.col("_n")

    def covers(pos: Column) -> Column:
        return (start < pos) & (pos <= end)

    middle = ordered.filter(covers(lo) | covers(hi))
    return middle.groupBy(*by).agg(F.avg(value).alias(out))


def top_rows(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``: each task keeps its own best k, then k
    rows per task are merged (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def ranks_within(df: DataFrame, value: str, out: str = "anomaly_rank") -> DataFrame:
    """Dense rank by descending ``value`` within a small table (such as a top-k
    result). For the top rows of a table it equals the rank over the table,
    since every row with a higher value is among them."""
    return df.withColumn(out, F.dense_rank().over(Window.orderBy(F.col(value).desc())).cast("long"))
