"""Radius and nearest searches against brute force, including the pole and the date line."""

from __future__ import annotations

import math
import random

from arealens.functions.geo import EARTH_RADIUS_M
from arealens.operators import spatial


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _points():
    rng = random.Random(7)
    centres = [(48.14, 11.58), (89.999, 0.0), (0.0, 179.999), (-33.9, 151.2), (0.0, 0.0)]
    areas = [("C", f"a{i}", lat, lon) for i, (lat, lon) in enumerate(centres)]
    areas.append(("C", "far", -60.0, -100.0))
    areas.append(("C", "nullpos", None, None))
    pois = []
    pid = 0
    for lat, lon in centres:
        for _ in range(60):
            dlat = rng.uniform(-0.009, 0.009)
            dlon = rng.uniform(-0.009, 0.009)
            plon = lon + dlon
            plon = plon - 360 if plon > 180 else plon
            pois.append((pid, f"p{pid}", max(-90.0, min(90.0, lat + dlat)), plon, rng.choice(["Bar", "Cafe", None])))
            pid += 1
    # A shared POI near two areas, and copies of one POI.
    pois.append((pid, "dup", 48.1401, 11.5801, "Bar"))
    pois.append((pid, "dup", 48.1401, 11.5801, "Bar"))
    pois.append((pid + 1, "nopos", None, None, "Bar"))
    areas.append(("C", "twin", 48.1402, 11.5802))
    return areas, pois


def _frames(spark):
    areas, pois = _points()
    a = spark.createDataFrame(areas, "city STRING, area_id STRING, lat DOUBLE, lon DOUBLE")
    p = spark.createDataFrame(pois, "poi_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, category STRING")
    return areas, pois, a, p


def test_radius_join_equals_brute_force(spark):
    areas, pois, a, p = _frames(spark)
    got = {(r.area_id, r.poi_id): r.distance_m for r in spatial.nearby_pois(a, spatial.located_pois(p), 500.0).collect()}
    want = {}
    for _, aid, alat, alon in areas:
        for pid, _, plat, plon, _ in pois:
            if alat is None or plat is None:
                continue
            d = _hav(alat, alon, plat, plon)
            if d <= 500.0:
                want[(aid, pid)] = d
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6) for k in want)
    assert any(k[0] == "a1" for k in want) and any(k[0] == "a2" for k in want)


def test_radius_join_plans_without_cartesian_product(spark):
    _, _, a, p = _frames(spark)
    plan = spatial.nearby_pois(a, spatial.located_pois(p), 500.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cap_keeps_nearest_with_ties_to_smaller_id(spark):
    pairs = spark.createDataFrame(
        [("C", "a", 3, 10.0), ("C", "a", 1, 10.0), ("C", "a", 2, 5.0), ("C", "b", 9, 1.0)],
        "city STRING, area_id STRING, poi_id BIGINT, distance_m DOUBLE",
    )
    got = [(r.area_id, r.poi_id, r["rank"]) for r in spatial.cap_nearest(pairs, 2).orderBy("area_id", "rank").collect()]
    assert got == [("a", 2, 1), ("a", 1, 2), ("b", 9, 1)]


def test_nearest_poi_equals_brute_force(spark):
    areas, pois, a, p = _frames(spark)
    got = {r.area_id: (r.poi_id, r.distance_m) for r in spatial.nearest_poi(a, spatial.located_pois(p, ["poi_id", "lat", "lon"])).collect()}
    for _, aid, alat, alon in areas:
        if alat is None:
            assert aid not in got
            continue
        best = min((_hav(alat, alon, plat, plon), pid) for pid, _, plat, plon, _ in pois if plat is not None)
        assert got[aid][0] == best[1]
        assert math.isclose(got[aid][1], best[0], rel_tol=1e-9, abs_tol=1e-6)
