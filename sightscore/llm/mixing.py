"""Ordering of documents from many sources so that their shares follow a schedule.

Every source has a weight that changes linearly over the training run. Its
share of all words is the mean of that weight, up to a limit of repeats. The
integral of the weight says how many of its words are due at each moment; the
inverse of that gives each document, by the words before it in its source, a
position in the run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightscore.functions.draws import uniform_draw
from sightscore.llm.common import free_name, stored
from sightscore.llm.running import in_ranges, with_running

MAX_REPEATS = 3
# (weight at the start, weight at the end) of the sources in order, repeating; the means are 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Adds ``first``, ``last`` (the weight's ends) and ``target`` to one row per ``source`` with its ``source_size``.

    Sources take the schedule's entries in the order of their names, null
    last. All targets together are the sum of all sizes. None exceeds
    ``max_repeats`` times its source's size; what is above goes to the others
    by weight. One number per pass reaches the driver.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)
    pick = lambda k: F.element_at(F.array(*(F.lit(float(s[k])) for s in schedule)), place + 1)
    weighted = stored(sizes.select("source", "source_size", pick(0).alias("first"), pick(1).alias("last")), "sources")
    weight, limit = (F.col("first") + F.col("last")) / 2, F.col("source_size") * float(max_repeats)
    level, before = 0.0, None
    # Each pass finds the level at which sources that reached their limit leave the rest to the others.
    while level != before:
        before = level
        full = limit <= weight * before if before else F.lit(False)
        spare, open_weight = weighted.agg(
            F.sum("source_size") - F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(~full, weight).otherwise(0.0))
        ).first()
        level = spare / open_weight if open_weight else before
    return weighted.withColumn("target", F.least(limit, weight * level))


def due_at(share: Column, first: Column, last: Column) -> Column:
    """When in the run (0 to 1) a source has been asked for ``share`` of its words.

    Solves first * t + (last - first) * t^2 / 2 = share * (first + last) / 2 for t.
    """
    due = share * (first + last)
    return due / (first + F.sqrt(F.greatest(first * first + (last - first) * due, F.lit(0.0))))


def planned_mix(
    docs: DataFrame,
    schedule: tuple[tuple[float, float], ...] = SCHEDULE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``docs`` with a column ``mix``: ``size``, ``source_size``, ``target`` and ``positions``.

    ``positions`` holds one position per time that the document is taken:
    none, or up to ``max_repeats``. In each source, documents come in an order
    drawn from ``seed`` and are taken whole; one is taken if its middle word
    lies before the source's target, so a source misses its target by half a
    document at most. Documents without words are never taken. An existing
    column ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    size, draw, block = (free_name(docs, c) for c in ("size", "draw", "block"))
    measured = docs.withColumn(size, word_count(F.col(text))).withColumn(
        draw, uniform_draw("mix", seed, F.col(doc_id), F.col(text))
    )
    # Running totals in two steps: within blocks of a source, and over the blocks; neither grows beyond the root of the rows.
    blocks = max(1, math.isqrt(docs.count()))
    measured = measured.withColumn(block, F.floor(F.col(draw) * blocks))
    totals = measured.groupBy(F.col(source).alias("source"), F.col(block).alias("block")).agg(F.sum(size).alias("words"))
    totals = stored(totals, "source-blocks")
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), schedule, max_repeats)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"], "block", F.struct("start", "source_size", "target", "first", "last").alias("plan")
    )
    plan_name = free_name(docs, "plan")
    plan = stored(plan, "mix-plan").toDF(free_name(docs, "s"), free_name(docs, "b"), plan_name)
    s, b, _ = plan.columns
    rows = measured.join(plan, F.col(source).eqNullSafe(F.col(s)) & (F.col(block) == F.col(b)))
    within = Window.partitionBy(s, b).orderBy(draw, doc_id).rowsBetween(Window.unboundedPreceding, -1)
    p = F.col(plan_name)
    middle = p["start"] + F.coalesce(F.sum(size).over(within), F.lit(0)) + F.col(size) / 2
    at = free_name(docs, "at")
    rows = rows.withColumn(at, middle)
    repeats = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: (F.col(at) + k * p["source_size"]) / p["target"]),
        lambda share: share < 1,
    )
    positions = F.when(F.col(size) > 0, F.transform(repeats, lambda x: due_at(x, p["first"], p["last"]))).otherwise(
        F.expr("cast(array() as array<double>)")
    )
    mix = F.struct(F.col(size).alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"), positions.alias("positions"))
    return rows.select(*docs.columns, mix.alias("mix"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them, repeats included, sorted by position over all partitions.

    Takes the options of ``planned_mix``.
    """
    planned = planned_mix(docs, **options)
    at = free_name(docs, "position")
    taken = planned.select(*docs.columns, F.explode("mix.positions").alias(at))
    return taken.repartitionByRange(at).sortWithinPartitions(at).drop(at)


def training_order(planned: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The run itself, from the result of :func:`planned_mix`: one row per time that a document is
    taken, sorted by position over all partitions, with its other columns but ``mix``, its
    ``position``, and as ``start`` the number of words that the run takes before it."""
    others = [c for c in planned.columns if c != "mix"]
    taken = planned.select(*others, F.lit(0).alias("run"), F.col("mix.size").alias("size"), F.explode("mix.positions").alias("position"))
    order = ["position", doc_id]
    rows = with_running(in_ranges(taken, "run", order, "training-order"), "run", order, {"end": F.col("size")})
    return rows.select(*others, "position", (F.col("end") - F.col("size")).alias("start"))
