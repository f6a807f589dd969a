"""Groups of POIs that lie close together: dense venue districts, and venues listed several times.

The Earth is cut into cubes so small that all POIs of one cube lie within the radius of each other. A crowded
cube is one group from the start, and no pairs inside it are compared. Joins deal the rows out by blocks of many cubes, so that few
rows are needed in more than one block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.functions.geo import EARTH_RADIUS_M, cube_cell, haversine_m, reached_cubes
from arealens.operators.graphs import connected
from arealens.operators.spatial import CELL
from arealens.session import written

#: Cubes along the side of a block.
BLOCK = 16
BLOCK_CELL = ["bx", "by", "bz"]


def _side(radius_m: float) -> float:
    """Side of a cube whose diagonal is just below the radius; cubes up to two places apart can hold near points."""
    return 0.9999 * radius_m / 3 ** 0.5


def with_cell(points: DataFrame, radius_m: float) -> DataFrame:
    return points.select("*", cube_cell(F.col("lat"), F.col("lon"), _side(radius_m)).alias("cell")).select(*points.columns, "cell.*")


def _distance() -> Column:
    return haversine_m(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))


def _reached_blocks(cubes: DataFrame) -> DataFrame:
    """Each cube once for every block with cubes up to two places from it."""
    for block, c in zip(BLOCK_CELL, CELL):
        cubes = cubes.withColumn(block, F.explode(F.sequence(F.floor((F.col(c) - 2) / BLOCK), F.floor((F.col(c) + 2) / BLOCK))))
    return cubes


def _cube_pairs(cubes: DataFrame, by: list[str]) -> DataFrame:
    """Each pair of occupied cubes up to two places apart once; the columns of the second one begin with ``near_``."""
    near = cubes.select(*by, *(F.floor(F.col(c) / BLOCK).alias(block) for block, c in zip(BLOCK_CELL, CELL)),
                        *(F.col(c).alias(f"near_{c}") for c in cubes.columns if c not in by))
    beside = [F.abs(F.col(c) - F.col(f"near_{c}")) <= 2 for c in CELL]
    return _reached_blocks(cubes).join(near, [*by, *BLOCK_CELL]).where((F.col("head") < F.col("near_head")) & beside[0] & beside[1] & beside[2])


def chained(points: DataFrame, radius_m: float, by: list[str] | None = None) -> DataFrame:
    """Group points that chains of steps up to ``radius_m`` connect: adds ``group``, its smallest ``poi_id``.

    Only points with equal ``by`` columns connect. A cube counts as one node. One position of each cube connects most of them, and
    all different positions are compared only between cubes that are still apart.
    """
    by = by or []
    cells = written(with_cell(points, radius_m))
    spot = F.struct("lat", "lon")
    cubes = written(cells.groupBy(*by, *CELL).agg(F.min("poi_id").alias("head"), F.min(spot).alias("one"), (F.min(spot) < F.max(spot)).alias("wide")))
    near = haversine_m(F.col("one.lat"), F.col("one.lon"), F.col("near_one.lat"), F.col("near_one.lon")) <= radius_m
    pairs = _cube_pairs(cubes, by).select("head", "near_head", near.alias("near"), (F.col("wide") | F.col("near_wide")).alias("wide"))
    pairs = written(pairs.where("near or wide"))
    parts = connected(pairs.where("near").select(F.col("head").alias("a"), F.col("near_head").alias("b")))
    apart = pairs.where("not near")
    for end in ("head", "near_head"):
        apart = apart.join(parts.select(F.col("node").alias(end), F.col("root").alias(f"{end}_part")), end, "left").withColumn(f"{end}_part", F.coalesce(f"{end}_part", end))
    apart = written(apart.where("head_part <> near_head_part").select("head", "near_head", "head_part", "near_head_part"))
    ends = apart.select("head").union(apart.select("near_head")).distinct()
    spots = written(cells.join(cubes.join(ends, "head", "left_semi").select(*by, *CELL, "head"), [*by, *CELL]).select("head", "lat", "lon").distinct())
    links = apart.join(spots, "head").join(spots.withColumnsRenamed({c: f"near_{c}" for c in spots.columns}), "near_head").where(_distance() <= radius_m)
    joined = connected(links.select(F.col("head_part").alias("a"), F.col("near_head_part").alias("b")).distinct())
    groups = cubes.select(*by, *CELL, "head").join(parts.select(F.col("node").alias("head"), F.col("root").alias("part")), "head", "left").withColumn("part", F.coalesce("part", "head"))
    groups = groups.join(joined.withColumnRenamed("node", "part"), "part", "left").select(*by, *CELL, F.coalesce("root", "part").alias("group"))
    return cells.join(groups, [*by, *CELL]).drop(*CELL)


def _near(points: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Points with the others (``near_lat``, ``near_lon``) within the radius, and their ``distance_m``."""
    side = 3 * radius_m
    own = points.select("*", cube_cell(F.col("lat"), F.col("lon"), side).alias("cell")).select(*points.columns, "cell.*")
    pairs = own.join(reached_cubes(others, "near_lat", "near_lon", radius_m, side), CELL)
    return pairs.where(F.abs(F.col("lat") - F.col("near_lat")) <= math.degrees(1.001 * radius_m / EARTH_RADIUS_M)).withColumn("distance_m", _distance()).where(
        F.col("distance_m") <= radius_m).drop(*CELL)


def hotspot_members(pois: DataFrame, radius_m: float = 100.0, least: int = 30) -> DataFrame:
    """The POIs of every dense district: ``poi_id, lat, lon, category, dense, hotspot_id``.

    A POI is dense if at least ``least`` POIs, itself included, lie within the radius. Dense POIs form a district with
    those in reach, and others join that of their nearest dense POI. Only POIs in cubes of fewer than ``least`` POIs are
    compared with those around them.
    """
    cells = written(with_cell(pois.select("poi_id", "lat", "lon", "category"), radius_m))
    full = cells.groupBy(*CELL).agg((F.count("*") >= least).alias("full"))
    cells = written(cells.join(full, CELL).drop(*CELL))
    spots = cells.groupBy(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon")).agg(F.count("*").alias("n"))
    crowd = _near(cells.where("not full").select("poi_id", "lat", "lon"), spots, radius_m).groupBy("poi_id").agg((F.sum("n") >= least).alias("dense"))
    rated = written(cells.join(crowd.where("dense"), "poi_id", "left").select("poi_id", "lat", "lon", "category", (F.col("full") | F.coalesce("dense", F.lit(False))).alias("dense")))
    groups = written(chained(rated.where("dense"), radius_m).withColumnRenamed("group", "hotspot_id"))
    spots = groups.groupBy(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon")).agg(F.min("poi_id").alias("near_id"), F.min("hotspot_id").alias("hotspot_id"))
    others = rated.where("not dense")
    best = _near(others.select("poi_id", "lat", "lon"), spots, radius_m).groupBy("poi_id").agg(F.min(F.struct("distance_m", "near_id", "hotspot_id")).alias("best"))
    return groups.unionByName(others.join(best.select("poi_id", "best.hotspot_id"), "poi_id"))


def hotspots(members: DataFrame) -> DataFrame:
    """One row per dense district: its position, POIs and most frequent category."""
    counts = members.where("category is not null").groupBy("hotspot_id", "category").agg(F.count("*").alias("n"))
    top = counts.groupBy("hotspot_id").agg(F.min(F.struct(-F.col("n"), "category")).alias("top")).select("hotspot_id", "top.category")
    own = F.when(F.col("poi_id") == F.col("hotspot_id"), F.struct("lat", "lon"))
    rows = members.groupBy("hotspot_id").agg(F.max(own).alias("at"), F.count_if("dense").alias("n_dense"), F.count("*").alias("n_pois"))
    return rows.join(top, "hotspot_id", "left").select("hotspot_id", "at.lat", "at.lon", "n_dense", "n_pois", "category")


def venue_duplicates(pois: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """POIs that share their venue with another id: ``poi_id, venue_id, n_ids, keep``.

    Equal names, but for outer spaces and case, within the radius are one venue, also through a chain. The POI with the latest change is kept.
    """
    named = pois.select("poi_id", "lat", "lon", "updated_at", F.lower(F.trim("name")).alias("name"))
    groups = written(chained(named, radius_m, ["name"]).drop("name", "lat", "lon"))
    order = F.struct("updated_at", -F.col("poi_id"))
    venues = groups.groupBy("group").agg(F.count("*").alias("n_ids"), F.max_by("poi_id", order).alias("kept")).where("n_ids > 1")
    return groups.join(venues, "group").select("poi_id", F.col("group").alias("venue_id"), "n_ids", (F.col("poi_id") == F.col("kept")).alias("keep"))
