"""Running totals inside groups of any size.

A window over a group puts all of its rows in one task. Here the rows are
sorted and cut into ranges first, so that a large group lies in many of them.
Totals run inside each range, and the first group of a range adds what its
earlier ranges hold: one row for each range at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightscore.llm.common import stored


def in_ranges(df: DataFrame, group: str, order: Sequence[str], purpose: str) -> DataFrame:
    """``df`` stored in ranges of (``group``, ``order``), numbered by a new column ``part``."""
    return stored(df.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), purpose)


def with_running(
    rows: DataFrame, group: str, order: Sequence[str], sums: dict[str, Column], xors: dict[str, Column] | None = None
) -> DataFrame:
    """Add the running sum, or running exclusive or, of long columns up to each row of its group.

    ``rows`` come from :func:`in_ranges` with the same ``group``, which isn't
    null, and ``order``. Rows equal in ``order`` are taken one after another.
    """
    kinds = {n: (F.sum, c) for n, c in sums.items()} | {n: (F.bit_xor, c) for n, c in (xors or {}).items()}
    so_far = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part", group).agg(*[total(c.cast("long")).alias(n) for n, (total, c) in kinds.items()])
    before = totals.select(
        "part", F.col(group).alias("_group"), *[total(n).over(earlier).alias(f"_{n}") for n, (total, _) in kinds.items()]
    ).filter(" or ".join(f"_{n} is not null" for n in kinds))
    # Only the first group of a range goes on from an earlier one.
    local = rows.withColumns({n: total(c.cast("long")).over(so_far) for n, (total, c) in kinds.items()})
    joined = local.join(F.broadcast(before.withColumnRenamed("part", "_part")), F.expr(f"part = _part and {group} = _group"), "left")
    offset = {n: F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in kinds}
    added = {n: F.col(n) + offset[n] if total is F.sum else F.col(n).bitwiseXOR(offset[n]) for n, (total, _) in kinds.items()}
    return joined.select(*rows.columns, *[c.alias(n) for n, c in added.items()])
