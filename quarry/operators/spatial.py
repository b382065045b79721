"""Nearest neighbours on a sphere, by grids of different fineness.

Positions become points of the unit sphere and are sorted into cubes, so
neither the date line nor the poles need care.  Each position first looks for
the smallest cube around it that holds enough neighbours.  Those neighbours
bound how far away the nearest ones can be, and the cubes around the position
hold every candidate within this reach.  Dense and empty areas thus cost about
the same for a position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A cube of level n has sides of 4 / 2**n earth radii; those of the last level are 24 m wide.
FINEST = 20
LEVEL_0_SIDE = 4.0


def _cube(level: Column, shifts: Column | None = None) -> Column:
    """Number of the cube of ``level`` around a point, moved by ``shifts`` cubes along each axis."""
    number = F.lit(0)
    for i, axis in enumerate("xyz"):
        step = F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level) / LEVEL_0_SIDE) + 1
        number = number * 2**21 + step + (0 if shifts is None else shifts[i])
    return number


def half_chord_squared(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Grows with the great-circle distance and stays exact for near points (the haversine of the angle)."""
    across = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2.0))
    return F.pow(F.sin(F.radians(lat_b - lat_a) / 2), F.lit(2.0)) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across


def nearest_on_sphere(points: DataFrame, key: str, group: str, count: int) -> DataFrame:
    """``points`` with a column ``nearest``: the ``count`` nearest others of the same ``group``, nearest first.

    ``points`` has ``latitude`` and ``longitude`` in degrees and a unique
    ``key``; equal distances go by key.  ``nearest`` lists the others' rows,
    fewer where the group has fewer.  Points at one position are searched for
    once, and no more of them than an answer can hold are candidates, so a
    crowded position costs no more than any other.  Only candidates within
    reach are sorted.  The joins merge sorted rows, since each point stands in
    a cube of every level, which is far more than Spark expects to broadcast.
    """
    position = [group, "latitude", "longitude"]
    up, round_ = F.radians("latitude"), F.radians("longitude")
    on_sphere = points.withColumns({"x": F.cos(up) * F.cos(round_), "y": F.cos(up) * F.sin(round_), "z": F.sin(up)})
    first = F.row_number().over(Window.partitionBy(*position).orderBy(key))
    stock = on_sphere.withColumn("nth", first).where(F.col("nth") <= count + 1)
    places = stock.where("nth = 1").select(*position, "x", "y", "z")

    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    in_cubes = lambda rows, *columns: (rows.select(*columns, "x", "y", "z", levels)
                                       .withColumn("cube", _cube(F.col("level"))).drop("x", "y", "z"))
    enough = (in_cubes(stock, group).groupBy(group, "level", "cube").count()
              .where(F.col("count") > count).drop("count"))
    smallest = (in_cubes(places, *position).join(enough.hint("merge"), [group, "level", "cube"])
                .groupBy(*position).agg(F.max(F.struct("level", "cube")).alias("smallest")).select(*position, "smallest.*"))
    found = in_cubes(stock.withColumn("other", F.struct(*points.columns)), group, "other")
    distance = half_chord_squared(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    # The slack covers rounding.
    reach = F.get(F.sort_array(F.collect_list(distance)), F.lit(count)) * (1 + 1e-9)
    reaches = (smallest.join(found.hint("merge"), [group, "level", "cube"])
               .groupBy(*position, "level").agg(reach.alias("reach")))
    # The neighbours in a cube are less than two sides away: in the cubes of twice that side around the position.
    moves = F.array(*[F.array(*map(F.lit, (a, b, c))) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    searched = (places.join(reaches.hint("merge"), position, "left")
                .withColumn("level", F.greatest(F.coalesce("level", F.lit(0)) - 1, F.lit(0)))
                .withColumn("move", F.explode(moves)).withColumn("cube", _cube(F.col("level"), F.col("move")))
                .select(*position, "reach", "level", "cube"))
    rank = F.row_number().over(Window.partitionBy(*position).orderBy("distance", f"other.{key}"))
    nearest = (searched.join(found.hint("merge"), [group, "level", "cube"]).withColumn("distance", distance)
               .where("reach is null or distance <= reach").withColumn("rank", rank).where(F.col("rank") <= count + 1)
               .groupBy(*position).agg(F.array_sort(F.collect_list(F.struct("rank", "other"))).alias("nearest")))
    others = F.filter(F.transform("nearest", lambda n: n["other"]), lambda o: o[key] != F.col(key))
    return points.join(nearest.hint("merge"), position).withColumn("nearest", F.slice(others, 1, count)).select(*points.columns, "nearest")
