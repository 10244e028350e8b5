"""Distance from each place to the nearest other place of the same kind, exactly.

Places are points on a sphere in space, which has no poles or date line, cut
into cubes. A place first looks for others in its own cube. If one is no further
away than a cube is wide, only the cubes around it can hold a closer one, and of
these only the ones that reach closer, mostly none. The others look again among
larger cubes, until the whole sphere is searched. The first cubes are so small
that none holds a crowd, and only places far from all others reach the large
ones, so pairs don't grow with the square of the places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightscore.sources.workspace import store

EARTH_KM = 6371.0
# Places that a cube may hold in the first round.
CROWD = 256
# Cubes are 2^-n wide, in radii of the sphere.
WIDEST, FIRST, FINEST = -1, 3, 45


# Allowance for rounding in coordinates, in radii.
ROUNDING = 1e-14


def _point() -> tuple[Column, Column, Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def _cube(width: int) -> list[Column]:
    return [F.floor(c * F.lit(2.0**width)).alias(n) for c, n in zip(_point(), "xyz")]


def _cubes_in_reach(found: DataFrame, width: int) -> DataFrame:
    """For each place, the cubes around its own that may hold a place closer than the one it
    ``found``, or all of them if it found none."""
    side = 2.0**-width
    steps = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    gaps = F.lit(0.0)
    for axis, c in zip("xyz", _point()):
        found = found.select("*", steps.alias(f"step_{axis}"))
        step, low = F.col(f"step_{axis}"), F.col(axis) * F.lit(side)
        gap = F.when(step == 1, low + side - c).when(step == -1, c - low).otherwise(0.0)
        gaps = gaps + F.pow(F.greatest(gap, F.lit(0.0)), 2)
    around = found.filter("step_x != 0 or step_y != 0 or step_z != 0")
    around = around.filter(F.col("h").isNull() | (F.sqrt(gaps) <= 2 * F.sqrt("h") + ROUNDING))
    return around.withColumns({axis: F.col(axis) + F.col(f"step_{axis}") for axis in "xyz"}).drop("step_x", "step_y", "step_z", "h")


def _half_chord_squared() -> Column:
    """Of the line between two places, in radii (the haversine formula)."""
    lat, other = F.radians("latitude"), F.radians("other_latitude")
    turn = F.radians(F.col("longitude") - F.col("other_longitude"))
    return F.pow(F.sin((lat - other) / 2), 2) + F.cos(lat) * F.cos(other) * F.pow(F.sin(turn / 2), 2)


def nearest_other_place(df: DataFrame, key: str, out: str = "nearest_km", radius: float = EARTH_KM) -> DataFrame:
    """Rows of ``df`` with a latitude and longitude, and the great-circle distance to the nearest
    different place among rows with the same ``key``; null if there is none.

    Rows with a coordinate that is null, NaN or out of range are left out.
    """
    rows = df.filter("latitude between -90 and 90 and longitude between -180 and 180")
    place = [key, "latitude", "longitude"]
    places = store(rows.select(*place).distinct())
    several = places.groupBy(key).count().filter("count > 1").select(key)
    searching = places.join(several, key, "left_semi")
    width = FIRST
    while width < FINEST and (searching.groupBy(key, *_cube(width)).count().agg(F.max("count")).first()[0] or 0) > CROWD:
        width += 1
    others = places.select(key, F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"), *place[1:])
    another = F.expr("latitude != other_latitude or longitude != other_longitude")
    done = []
    while not searching.isEmpty():
        cube = [key, *"xyz"]
        theirs = others.select(key, "other_latitude", "other_longitude", *_cube(width))
        # A place is in its own cube too, so each has a row here, with null if it is alone.
        pairs = searching.select(*place, *_cube(width)).join(theirs, cube)
        own = store(pairs.groupBy(*cube, *place[1:]).agg(F.min(F.when(another, _half_chord_squared())).alias("h")))
        close = F.lit(True) if width == WIDEST else F.coalesce(2 * F.sqrt("h") <= F.lit(2.0**-width), F.lit(False))
        around = _cubes_in_reach(own.filter(close), width).join(theirs, cube)
        done += [own.filter(close).select(*place, "h"), around.select(*place, _half_chord_squared().alias("h"))]
        if width == WIDEST:
            break
        searching = own.filter(~close).select(*place)
        width = max(WIDEST, width - 2)
    if not done:
        return rows.withColumn(out, F.lit(None).cast("double"))
    km = 2 * radius * F.asin(F.sqrt(F.least("h", F.lit(1.0))))
    nearest = reduce(DataFrame.unionAll, done).groupBy(*place).agg(F.min("h").alias("h"))
    found = nearest.select(*place, F.when(F.col("h").isNotNull(), km).alias(out))
    return rows.join(found, place, "left").select(*df.columns, out)
