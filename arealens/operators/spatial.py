"""Radius and nearest-neighbour searches between area points and POIs.

Spark has no spatial join, and a bare distance predicate plans as a Cartesian
product.  Both searches therefore bucket points into 3-D cubes on the sphere
and equi-join on cube keys.  For the radius search, POIs keep their one cube, area points
are expanded to the 27 cubes around them, and the haversine distance filters the candidates.
Every step is a built-in expression, so the join stays in whole-stage codegen
and adaptive execution can split a dense cube across tasks.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.session import materialize
from arealens.functions.geo import EARTH_RADIUS_M, cube_cell, haversine_m, length, neighbour_offsets, xyz

AREA, CELL = ["city", "area_id"], ["cx", "cy", "cz"]


def located_pois(pois: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """POIs with a position.

    Repeated export rows stay: they are exact copies, and the searches below drop them
    from the few pairs found, so the whole POI table is never shuffled for them.
    """
    cols = columns or ["poi_id", "name", "lat", "lon", "category"]
    return pois.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*cols)


def _pairs(areas: DataFrame, pois: DataFrame, side_m: float, carry: list[str]) -> DataFrame:
    cell = cube_cell(F.col("lat"), F.col("lon"), side_m)
    a = (
        areas.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("city", "area_id", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), cell.alias("cell"))
        .select("*", F.explode(neighbour_offsets()).alias("o"))
        .select(
            "city",
            "area_id",
            "a_lat",
            "a_lon",
            (F.col("cell.cx") + F.col("o.dx")).alias("cx"),
            (F.col("cell.cy") + F.col("o.dy")).alias("cy"),
            (F.col("cell.cz") + F.col("o.dz")).alias("cz"),
        )
    )
    p = pois.select(
        "poi_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), *carry, cell.alias("cell")
    ).select("poi_id", "p_lat", "p_lon", *carry, "cell.cx", "cell.cy", "cell.cz")
    return a.join(p, ["cx", "cy", "cz"], "inner").withColumn(
        "distance_m", haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("p_lat"), F.col("p_lon"))
    )


def within_radius(areas: DataFrame, pois: DataFrame, radius_m: float = 500.0, carry: list[str] | None = None) -> DataFrame:
    """(area, POI row) pairs within ``radius_m`` metres, with the distance; a repeated POI row repeats its pair.

    ``areas`` has city, area_id, lat, lon; ``pois`` has poi_id, lat, lon and any
    ``carry`` columns, which are passed through (e.g. name and category).
    """
    carry = carry or []
    pairs = _pairs(areas, pois, radius_m, carry)
    return pairs.where(F.col("distance_m") <= F.lit(float(radius_m))).select(
        "city", "area_id", "poi_id", "distance_m", *carry
    )


def nearby_pois(areas: DataFrame, pois: DataFrame, radius_m: float = 500.0, carry: list[str] | None = None) -> DataFrame:
    """Every (area, POI) pair within ``radius_m`` metres once, with the distance."""
    return within_radius(areas, pois, radius_m, carry).distinct()


def cap_nearest(pairs: DataFrame, limit: int = 100) -> DataFrame:
    """Keep each area's ``limit`` nearest POIs (ties to the smaller poi_id), with ``rank``.

    Copies of a pair share their rank and are dropped after the cut. The rank filter
    plans as a window group limit, which also trims each map task's rows to the top
    ``limit`` per area before the shuffle.
    """
    w = Window.partitionBy("city", "area_id").orderBy("distance_m", "poi_id")
    return pairs.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= limit).distinct()


def nearest_others(points: DataFrame, k: int, first_radius_m: float = 1000.0) -> DataFrame:
    """The ``k`` nearest other areas of each area in its city: ``city, area_id, near_id, distance_m``.

    Searches small circles first. Only areas with too few others inside go on to larger ones, so dense
    cities never compare all their areas. Ties go to the smaller id; a small city gives all it has.
    """
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*AREA, "lat", "lon")
    size = located.groupBy("city").agg(F.least(F.count("*") - 1, F.lit(k)).alias("wanted"))
    left = materialize(located.join(size, "city").where("wanted > 0"))
    others = left.select("city", F.col("area_id").alias("near_id"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    radius, found = first_radius_m, []
    while not left.isEmpty():
        around = left.select("*", cube_cell(F.col("lat"), F.col("lon"), radius).alias("c")).select("*", F.explode(neighbour_offsets()).alias("o")).select(
            *left.columns, *((F.col(f"c.{c}") + F.col(f"o.d{c[1]}")).alias(c) for c in CELL))
        cells = others.select("*", cube_cell(F.col("p_lat"), F.col("p_lon"), radius).alias("c")).select(*others.columns, "c.*")
        distance = haversine_m(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
        pairs = around.join(cells, ["city", *CELL]).where("area_id <> near_id").withColumn("distance_m", distance).where(
            (F.col("distance_m") <= radius) | (radius > 2 * EARTH_RADIUS_M))
        order = Window.partitionBy(*AREA).orderBy("distance_m", "near_id")
        near = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        near = materialize(near.select(*AREA, "near_id", "distance_m", "wanted"))
        done = near.groupBy(*AREA).agg(F.count("*").alias("n"), F.max("wanted").alias("most")).where("n >= most").select(*AREA)
        found.append(near.join(done, AREA, "left_semi").drop("wanted"))
        left, radius = materialize(left.join(done, AREA, "left_anti")), radius * 4
    return reduce(DataFrame.union, found) if found else left.select(*AREA, F.col("area_id").alias("near_id"), F.col("lat").alias("distance_m"))


def nearest_poi(areas: DataFrame, pois: DataFrame, first_side_m: float = 500.0, growth: int = 8) -> DataFrame:
    """Each area's nearest POI at any distance (ties to the smaller poi_id).

    Searches from large cubes down to small ones. Every occupied cube knows one of its
    POIs, and the nearest of these is an upper bound for an area. Cubes that lie wholly
    beyond it are dropped, and the others are replaced by the occupied cubes inside them.
    At the end an area meets only the POIs of the small cubes that its nearest POI can be in.
    """
    sides = [float(first_side_m)]
    while sides[-1] < 2 * EARTH_RADIUS_M:
        sides.append(sides[-1] * growth)
    located = pois.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    located = located.select("poi_id", "lat", "lon", cube_cell(F.col("lat"), F.col("lon"), sides[0]).alias("cell"))
    located = located.select("poi_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "cell.*")
    point = F.struct(*(v.alias(n) for n, v in zip("xyz", xyz(F.col("p_lat"), F.col("p_lon")))))
    occupied = [materialize(located.groupBy(*CELL).agg(F.min(point).alias("one")))]
    for _ in sides[2:]:
        outer = (F.floor(F.col(c) / growth).alias(c) for c in CELL)
        occupied.append(occupied[-1].groupBy(*outer).agg(F.min("one").alias("one")))

    # The eight largest cubes meet in the Earth's centre and hold everything.
    whole = F.array(*(F.struct(*(F.lit(v).cast("long").alias(c) for c, v in zip(CELL, o))) for o in product((-1, 0), repeat=3)))
    near = areas.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *AREA, "lat", "lon", *(v.alias(n) for n, v in zip("xyz", xyz(F.col("lat"), F.col("lon")))), F.explode(whole).alias("cell")
    ).select(*AREA, "lat", "lon", "x", "y", "z", "cell.*")
    for side, cubes in zip(sides[-2::-1], occupied[::-1]):
        inner = cubes.select("*", *(F.floor(F.col(c) / growth).alias(f"outer_{c}") for c in CELL))
        near = near.withColumnsRenamed({c: f"outer_{c}" for c in CELL}).join(inner, [f"outer_{c}" for c in CELL])
        to_cube = length(F.greatest(F.col(c) * side - F.col(n), F.col(n) - (F.col(c) + 1) * side, F.lit(0.0)) for c, n in zip(CELL, "xyz"))
        to_one = length(F.col(n) - F.col(f"one.{n}") for n in "xyz")
        bound = F.min(to_one).over(Window.partitionBy(*AREA))
        near = near.withColumn("bound", bound).where(to_cube <= F.col("bound") + 1)  # a metre for rounding
        near = near.select(*AREA, "lat", "lon", "x", "y", "z", *CELL)
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
    best = near.join(located, CELL).groupBy(*AREA).agg(F.min(F.struct(distance.alias("distance_m"), "poi_id")).alias("b"))
    return best.select(*AREA, "b.poi_id", "b.distance_m")
