"""Great-circle distance and the 3-D cube cells used for radius searches."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all great-circle distances.
EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on a sphere of the Earth's radius, in metres from its centre."""
    phi, lmb = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def cube_cell(lat: Column, lon: Column, side_m: float) -> Column:
    """Cube of side ``side_m`` holding the point, as a struct of three longs.

    A chord is never longer than its arc, so every point within ``side_m`` of
    another lies in one of the 27 cubes around it, at any latitude and across
    the date line.
    """
    x, y, z = xyz(lat, lon)
    s = F.lit(float(side_m))
    return F.struct(
        F.floor(x / s).alias("cx"), F.floor(y / s).alias("cy"), F.floor(z / s).alias("cz")
    )


def neighbour_offsets() -> Column:
    """The 27 offsets (dx, dy, dz) in {-1, 0, 1}^3 from a cube to its neighbours and itself."""
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in offsets]
    )


def length(parts: Iterable[Column]) -> Column:
    """Length of a vector with the given components."""
    return F.sqrt(reduce(Column.__add__, (part * part for part in parts)))


def reached_cubes(points: DataFrame, lat: str, lon: str, radius_m: float, side_m: float) -> DataFrame:
    """Each point once for every cube of side ``side_m`` that may hold points within ``radius_m`` of it: adds ``cx, cy, cz``.

    The larger the cubes, the fewer a point reaches. Cubes that lie wholly above or below the ground are left out.
    """
    cells = ("cx", "cy", "cz")
    out = points.select("*", *(v.alias(f"at_{c}") for c, v in zip(cells, xyz(F.col(lat), F.col(lon)))))
    for c in cells:
        out = out.select("*", F.explode(F.sequence(*(F.floor((F.col(f"at_{c}") + r) / side_m) for r in (-radius_m, radius_m)))).alias(c)).drop(f"at_{c}")
    height = length((F.col(c) + 0.5) * side_m for c in cells) - EARTH_RADIUS_M
    return out.where(F.abs(height) <= 0.8661 * side_m)
