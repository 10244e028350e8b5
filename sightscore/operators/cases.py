"""Groups of records that are close to each other in place and time, directly or through others.

Space is cut into cubes and time into periods, so small that all records of a
kind in one cube and period are linked; they are taken together as one cluster.
Between two clusters one link is enough. The boxes around their places tell
whether all of them are near enough, or none. Only where that is open are both
cut into smaller boxes. A place at which thousands report the same bird is a
single point in all of this, and no two records are ever compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightscore.operators.components import smallest_connected
from sightscore.operators.nearest import EARTH_KM
from sightscore.sources.workspace import materialize

AXES = ("x", "y", "z")
# Cubes are halved so many times before their parts are compared; below the finest, single places are.
HALVINGS, FINEST = 3, 26


def _cube(width: int) -> Column:
    """The cube, 2^-width radii wide, around a place of one kind and period."""
    return F.struct("kind", "period", *[F.floor(F.col(c) * F.lit(2.0**width)).alias(c) for c in AXES])


def _boxes(places: DataFrame, cube: Column, *parent: Column) -> DataFrame:
    """The days and the extent of the places in each cube."""
    ends = [f(c).alias(f"{name}_{c}") for c in AXES for name, f in (("low", F.min), ("high", F.max))]
    boxes = places.groupBy(cube.alias("cube"), *parent).agg(F.min("first").alias("first"), F.max("last").alias("last"), *ends)
    inside = ["first", "last", *[f"{name}_{c}" for c in AXES for name in ("low", "high")]]
    return boxes.withColumn("box", F.struct(*inside)).drop(*inside)


def _compared(pairs: DataFrame, chord: float, days: int) -> DataFrame:
    """Pairs of boxes that hold a link (``sure``) or may hold one."""
    nearest = [F.greatest(F.lit(0.0), F.col(f"box_a.low_{c}") - F.col(f"box_b.high_{c}"), F.col(f"box_b.low_{c}") - F.col(f"box_a.high_{c}")) for c in AXES]
    furthest = [F.greatest(F.col(f"box_a.high_{c}") - F.col(f"box_b.low_{c}"), F.col(f"box_b.high_{c}") - F.col(f"box_a.low_{c}")) for c in AXES]
    near, far = (sum((d * d for d in distances[1:]), distances[0] * distances[0]) for distances in (nearest, furthest))
    # Periods are the same or follow each other, so the days that are closest decide for all places.
    in_time = (F.col("box_b.first") - F.col("box_a.last") <= days) & (F.col("box_a.first") - F.col("box_b.last") <= days)
    return pairs.filter(in_time & (near <= chord**2)).withColumn("sure", far <= chord**2).drop("box_a", "box_b")


def _side(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.select(*[F.col(c).alias(f"{c}_{side}") for c in boxes.columns])


def _links(places: DataFrame, width: int, chord: float, days: int) -> DataFrame:
    """Pairs of clusters, by their cubes ``top_a`` and ``top_b``, with a link between them."""
    clusters = _boxes(places, _cube(width))
    # Places that are near enough lie in the same or in adjoining cubes of four times the width.
    wide = [F.shiftright(f"cube.{c}", 2).alias(c) for c in AXES]
    theirs = _side(clusters, "b").select("*", "cube_b.kind", "cube_b.period", *[F.shiftright(f"cube_b.{c}", 2).alias(c) for c in AXES])
    around = clusters.select("cube", "box", "cube.kind", F.explode(F.array("cube.period", F.col("cube.period") + 1)).alias("period"), *wide)
    for axis in AXES:
        around = around.withColumn("step", F.explode(F.sequence(F.lit(-1), F.lit(1)))).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    around = around.withColumnsRenamed({"cube": "cube_a", "box": "box_a"})
    pairs = around.join(theirs, ["kind", "period", *AXES]).filter("cube_a < cube_b or cube_a.period < cube_b.period")
    pairs = pairs.select(F.col("cube_a").alias("top_a"), F.col("cube_b").alias("top_b"), "cube_a", "cube_b", "box_a", "box_b")
    top, found = ["top_a", "top_b"], None
    while True:
        pairs = materialize(_compared(pairs, chord, days))
        sure = pairs.filter("sure").select(*top).distinct()
        found = sure if found is None else found.unionAll(sure)
        pairs = pairs.filter("not sure").join(sure, top, "left_anti")
        if pairs.isEmpty():
            return found
        parent = _cube(width).alias("parent")
        width += HALVINGS
        parts = _boxes(places, _cube(width) if width <= FINEST else F.struct("kind", "period", *AXES), parent)
        pairs = pairs.select(*top, F.col("cube_a").alias("parent_a"), F.col("cube_b").alias("parent_b"))
        pairs = pairs.join(_side(parts, "a"), "parent_a").join(_side(parts, "b"), "parent_b").drop("parent_a", "parent_b")


def with_cases(rows: DataFrame, kind: str, record: str, day: str, km: float, days: int, out: str = "case_id") -> DataFrame:
    """Add to each row the smallest ``record`` of its case.

    Two rows are linked if they have the same ``kind``, dates ``day`` at most
    ``days`` apart and places (``latitude``, ``longitude``) at most ``km`` apart
    on the globe. Rows linked directly or through others are one case. A row is a
    case of its own if its kind is null or empty, its date is null, or its place
    is missing or not on the globe. ``record`` is unique and not null.
    """
    chord = 2 * math.sin(km / EARTH_KM / 2)
    width = math.ceil(math.log2(math.sqrt(3) / chord))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    on_globe = F.expr("latitude between -90 and 90 and longitude between -180 and 180")
    date = F.unix_date(day)
    placed = rows.filter(on_globe & (F.col(kind) != "") & F.col(day).isNotNull()).select(
        F.col(record).alias("record"), F.col(kind).alias("kind"), date.alias("date"),
        F.floor(date / (days + 1)).alias("period"), *[c.alias(axis) for c, axis in zip(point, AXES)],
    )
    placed = materialize(placed)
    places = placed.groupBy("kind", "period", *AXES).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.min("record").alias("name")
    )
    places = materialize(places)
    names = materialize(places.groupBy(_cube(width).alias("cube")).agg(F.min("name").alias("name")))
    links = _links(places, width, chord, days)
    for side in "ab":
        links = links.join(names.select(F.col("cube").alias(f"top_{side}"), F.col("name").alias(side)), f"top_{side}")
    cases = names.join(smallest_connected(links.select("a", "b")).withColumnRenamed("node", "name"), "name", "left")
    cases = cases.select("cube", F.coalesce("smallest", "name").alias(out))
    found = placed.select(F.col("record").alias(record), _cube(width).alias("cube")).join(cases, "cube").select(record, out)
    return rows.join(found, record, "left").withColumn(out, F.coalesce(out, record)).select(*rows.columns, out)
