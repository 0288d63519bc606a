"""Exact nearest neighbours on the globe by an equi-join over map cells.

Points are placed on the unit sphere and dealt into cubic cells of many sizes, each half as wide
as the one before; so there is no seam at the date line or the poles.  Around each point the smallest cell
that holds enough others bounds how far its neighbours can be.  The search then needs only cells
of twice that width: the point's own and those that touch it.  Crowded places are thus
searched in small cells and empty ones in large cells, without ever pairing all points.

All points of one place are equally far from any other, so only the first few ids of a place can
be among the nearest.  Places are searched once, however many points they have.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from prodlens.operators.funnels import checkpointed

#: The narrowest cells are about six metres wide; level 0 is one cell for the whole globe.
LEVELS = 21
CELL = ["level", "cx", "cy", "cz"]
METRE = 1 / (1000 * EARTH_RADIUS_KM)


def _width(level: Column) -> Column:
    return 2 / F.pow(F.lit(2.0), level)


def _cells(points: DataFrame, levels: Column) -> DataFrame:
    """Each point with its cell at each of the levels."""
    dealt = points.withColumn("level", F.explode(levels))
    return dealt.withColumns({
        f"c{axis}": F.when(F.col("level") == 0, 0).otherwise(F.floor((F.col(axis) + 1) / _width(F.col("level")))).cast("long") for axis in "xyz"
    })


def nearest_neighbours(points: DataFrame, id_col: str, lat: str, lon: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` nearest other points of each point within its ``by`` group.

    Returns ``(id_col, rank, neighbour, distance_m)``.  Distances are great circles in whole
    metres; ties go to the lower id.  A point has fewer rows if its group has fewer others.
    Points without coordinates are left out.
    """
    by = list(by)
    place = [*by, "lat", "lon"]
    points = points.select(F.col(id_col).alias("id"), *by, F.col(lat).alias("lat"), F.col(lon).alias("lon")).where("lat is not null and lon is not null")
    first = points.withColumn("n", F.row_number().over(Window.partitionBy(*place).orderBy("id"))).where(F.col("n") <= k + 1)
    phi, lam = F.radians("lat"), F.radians("lon")
    places = checkpointed(first.groupBy(*place).agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumns({
        "x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi),
    }))

    located = _cells(places.select(*place, "x", "y", "z", F.size("ids").alias("n")), F.sequence(F.lit(1), F.lit(LEVELS)))
    enough = located.groupBy(*by, *CELL).agg(F.sum("n").alias("total")).where(F.col("total") > k).drop("total")
    smallest = located.join(enough, [*by, *CELL]).groupBy(*place).agg(F.max("level").alias("level"))
    level = F.greatest(F.coalesce("level", F.lit(1)) - 1, F.lit(0))
    searched = checkpointed(places.select(*place, "x", "y", "z").join(smallest, place, "left").withColumn("level", level))

    around = F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)])
    steps = F.when(F.col("level") == 0, F.array(F.array(*[F.lit(0)] * 3))).otherwise(around)
    queries = _cells(searched, F.array("level")).withColumn("step", F.explode(steps))
    queries = queries.select(*by, "level", *[(F.col(f"c{a}") + F.col("step")[i]).alias(f"c{a}") for i, a in enumerate("xyz")], F.struct("lat", "lon", "x", "y", "z").alias("here"))
    used = searched.groupBy(*by).agg(F.collect_set("level").alias("levels")) if by else searched.agg(F.collect_set("level").alias("levels"))
    held = _cells(places.join(used, by) if by else places.join(used), F.col("levels")).select(*by, *CELL, F.struct("lat", "lon", "x", "y", "z").alias("there"), "ids")

    apart = sum(F.pow(F.col(f"here.{a}") - F.col(f"there.{a}"), 2) for a in "xyz")
    reach = F.when(F.col("level") > 0, _width(F.col("level")) * math.sqrt(3) / 2 + 1.5 * METRE).otherwise(3.0)
    pairs = queries.join(held, [*by, *CELL]).where(apart <= reach * reach)
    metres = F.round(1000 * haversine_km(F.col("here.lat"), F.col("here.lon"), F.col("there.lat"), F.col("there.lon"))).cast("long")
    here = [*by, F.col("here.lat").alias("lat"), F.col("here.lon").alias("lon")]
    found = pairs.select(*here, metres.alias("distance_m"), F.explode("ids").alias("neighbour"))
    nearest = Window.partitionBy(*place).orderBy("distance_m", "neighbour")
    found = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    lists = found.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias("found"))  # k + 1 at most
    others = F.slice(F.filter("found", lambda other: other["neighbour"] != F.col("id")), 1, k)
    return points.join(lists, place).select("id", F.posexplode(others).alias("n", "other")).select(
        F.col("id").alias(id_col), (F.col("n") + 1).alias("rank"), "other.neighbour", "other.distance_m"
    )
